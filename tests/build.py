"""Builders for small test data lakes. All companies, numbers and texts in the tests are synthetic."""

import json
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from filinglake.schemas import INPUTS, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array": pa.list_(
        pa.struct(dict.fromkeys(("cik", "sic", "exchange_name"), pa.string()))
    ),
}

REVENUE_TAG = "RevenueFromContractWithCustomerExcludingAssessedTax"


def day(text: str) -> date:
    return date.fromisoformat(text)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema, filling missing columns with null."""
    columns = (INPUTS | TABLES)[name].columns
    assert all(row.keys() <= columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                name: _ARROW_TYPES[dtype.partition("<")[0]]
                for name, dtype in columns.items()
            }
        ),
    )


def land_tables(folder: Path, **tables: list[dict] | pa.Table) -> Path:
    """Append a Parquet part file to each named input or initial state table."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = table(name, rows) if isinstance(rows, list) else rows
        pq.write_table(
            rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
    return folder


def write_files(folder: Path, files: dict[str, str | bytes]) -> Path:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


def corrupt_files(*paths: Path) -> None:
    """Overwrite files with junk, preserving size and timestamps so that only a read detects the corruption."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"?" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def make_object_row(
    path: str, content: str | bytes, modified_at: datetime = instant("2024-06-01")
) -> dict:
    payload = content.encode() if isinstance(content, str) else content
    return {
        "object_path": path,
        "size_bytes": len(payload),
        "modified_at": modified_at,
        "payload": payload,
    }


def filing(
    ticker: str,
    accession: str,
    period: str = "2024-03-31",
    filed: str | None = "2024-05-01",
    **more,
) -> dict:
    return {
        "ticker": ticker,
        "accession_number": accession,
        "report_end_date": day(period),
        "filed_date": filed and day(filed),
        "form_type": "10-Q",
        "filing_url": f"link/{accession}",
        **more,
    }


def announcement(feed_id: int, ticker: str, accession: str, **more) -> dict:
    return {
        "feed_id": feed_id,
        "fetched_at": instant("2024-05-01T20:00:00"),
        "ticker": ticker,
        "accession_no": accession,
        "form_type": "10-Q",
        "filed_at": "2024-05-01T09:00:00-04:00",
        "period_of_report": "2024-03-31",
        "filing_url": f"link/{accession.replace('-', '')}",
        **more,
    }


def bar(
    bar_id: int,
    ticker: str,
    time: str,
    close: str,
    fetched: str = "2024-06-01T20:00:00",
) -> dict:
    return {
        "bar_id": bar_id,
        "fetched_at": instant(fetched),
        "ticker": ticker,
        "bar_time": time,
        "close_text": close,
    }


def price(ticker: str, time: str, close: float | None) -> dict:
    return {"ticker": ticker, "price_time": instant(time), "adj_close": close}


def make_ratio_row(ticker: str, accession: str, **more) -> dict:
    dates = {"report_end_date": day("2024-03-31"), "created_at": instant("2024-05-02")}
    return {"ticker": ticker, "accession_number": accession, **dates, **more}


def article(article_id: int, ticker: str, time: str, headline: str, **more) -> dict:
    return {
        "article_id": article_id,
        "ticker": ticker,
        "published_at": instant(time),
        "headline": headline,
        **more,
    }


def pdf(*lines: str) -> bytes:
    text_operators = "".join(f"({line}) Tj T*\n" for line in lines)
    return f"%PDF-1.4\n%{'.' * 100}\nstream\nBT\n{text_operators}ET\nendstream\n%%EOF\n".encode(
        "latin-1"
    )


def document(accession: str, revenue: int = 1000, period: str = "2024-03-31") -> dict:
    """Build a landed document row with three minimal financial statements and a PDF."""

    def make_facts(**values: int) -> dict:
        return {
            tag: [{"value": str(value), "period": {"endDate": period}}]
            for tag, value in values.items()
        }

    xbrl = {
        "CoverPage": {
            "DocumentPeriodEndDate": period,
            "EntityCommonStockSharesOutstanding": "50",
        },
        "StatementsOfIncome": make_facts(**{REVENUE_TAG: revenue}, NetIncomeLoss=100),
        "BalanceSheets": make_facts(Liabilities=600, StockholdersEquity=400),
        "StatementsOfCashFlows": make_facts(
            NetCashProvidedByUsedInOperatingActivities=120
        ),
    }
    return {
        "filing_url": f"link/{accession}",
        "xbrl_json": json.dumps(xbrl),
        "pdf_status": 200,
        "pdf_body": pdf("Management lifts targets for the year."),
    }
