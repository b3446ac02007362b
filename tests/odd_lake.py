"""Generate a small edge-case data lake from low-cardinality values so ties, duplicates and boundary cases are common.

All data is synthetic, and the malformed documents, files and texts are intentionally corrupted.
"""

import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

from filinglake.functions.paths import SUFFIXES, Layout
from filinglake.plans.statements import FIGURES
from filinglake.schemas import RATIOS, URI_COLUMNS
from tests.build import day, instant, land_tables, pdf, make_object_row

TICKERS = ["AAA"] * 6 + [
    "BB.B",
    "C_C",
    "D-D",
    "ÉÉ",
    "aaa",
    " AAA ",
    "_U",
    "Q,T",
    "N:1",
    "LONE",
    " ",
]
TICKERS_WITH_MISSING = [*TICKERS, "", None]
ACCESSIONS = [f"00{number:02d}24" for number in range(45)] + ["00‑99"]
FORMS = ["10-K", "10-Q"] * 6 + ["10-K/A", "8-K", "10-q", "10-Q ", "", None]
CIKS = ["7", "007", "8", "9", "10", "11", "000", "x7", " 7", "", None]
SICS = [
    "2846",
    " 2846 x",
    "100",
    "28465",
    "12",
    "1800",
    "3584",
    "SIC 2846",
    "٢٨٤٦",
    "",
    None,
]
NUMBERS = [
    "5",
    "8",
    "12.5",
    "-3",
    "0",
    "40",
    "7",
    " 6 ",
    "+.5",
    "2.",
    "1.5e2",
    "1e999",
    "1,204.50",
    "NaN",
    "12f",
    "0x10",
    "",
]
VOLUMES = [
    "100",
    "1200.0",
    "1.5e4",
    "310.5",
    "-7",
    "150e-1",
    "9007199254740993",
    "9223372036854775808",
    "0.0",
    "n/a",
    None,
]
DOUBLES = [
    5.0,
    8.0,
    12.5,
    40.0,
    7.0,
    6.0,
    0.0,
    -3.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
TAGS = [
    *FIGURES.values(),
    "Liabilities",
    "NetIncomeLoss",
    "Net-IncomeLoss",
    "Gain (Loss), Net",
    " a\N{NO-BREAK SPACE}b % ",
]
TAGS += ["From", "9Lives", "準備金", "Ticker", "a.b", ""]

START_DATE = day("2024-01-01")
PERIODS = [
    START_DATE + timedelta(days)
    for days in (0, 0, 91, 182, 351, 364, 366, 379, 380, 456, 600)
]


def build(folder: Path, seed: int = 1) -> Path:
    generator = _EdgeCaseRowGenerator(seed)
    return land_tables(
        folder,
        filing_feed=[generator.announcement(i) for i in range(260)],
        filing_metadata=[generator.filing() for _ in range(170)],
        ticker_sic_map=[
            {
                "entry_id": i,
                "ticker": generator.choice(TICKERS_WITH_MISSING),
                "sic": generator.choice(SICS),
            }
            for i in range(25)
        ],
        ticker_reference=[
            generator.lookup(ticker) for ticker in sorted(set(TICKERS))[1:]
        ],
        ticker_cache=[
            generator.profile(ticker)
            for ticker in ("aaa", "BB.B", "C_C", " D-D", "GONE", "")
        ],
        sic_ranges=[
            {
                "rule_no": i,
                "sic_lo": low,
                "sic_hi": high,
                "sector": f"S{i % 3}",
                "industry": f"I{i}",
            }
            for i, (low, high) in enumerate(
                [
                    (100, 1800),
                    (2000, 4000),
                    (2846, 2847),
                    (2846, 2847),
                    (9, 9),
                    (3000, 99999),
                ]
            )
        ],
        filing_documents=[
            generator.document(accession)
            for accession in [*ACCESSIONS[2:], *generator.new_accessions]
        ],
        bucket_objects=generator.objects(),
        price_bars=[generator.bar(i) for i in range(500)],
        price_data=[generator.price() for _ in range(2500)],
        financial_ratios=[generator.ratios() for _ in range(110)],
        news_articles=[generator.article(i) for i in range(600)],
    )


class _EdgeCaseRowGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.keys = [
            (self.choice(TICKERS), accession)
            for accession in ACCESSIONS + ACCESSIONS[::2]
        ]
        self.new_accessions = [f"01{number:02d}25" for number in range(25)]

    def of(self, *values):
        return self.choice(values)

    def some(self, entries: dict, keep_probability: float = 0.85) -> dict:
        return {
            name: value
            for name, value in entries.items()
            if self.random() < keep_probability
        }

    def written(self, accession: str) -> str:
        return self.of(accession, accession, f"{accession[:2]}-{accession[2:]}")

    def moment(self, first: int = -60, last: int = 560):
        hours = self.of(0, 0, 5, 23.999)
        return instant("2024-01-01") + timedelta(
            days=self.randrange(first, last), hours=hours
        )

    def announcement(self, index: int) -> dict:
        fetched_at = instant("2024-04-01T20:00:00") + timedelta(
            days=self.of(0, 1, 40), microseconds=self.of(0, 0, 0, 500)
        )
        filed_at = fetched_at - timedelta(
            seconds=self.of(0, 3600, 7200, 86400, 86401, -1, 400000)
        )
        accession = self.choice(self.new_accessions * 3 + ACCESSIONS)
        filed_at_local = f"{filed_at - timedelta(hours=4):%Y-%m-%dT%H:%M:%S}-04:00"
        return {
            "feed_id": (index * 7) % 260,
            "fetched_at": fetched_at,
            "ticker": self.choice([*TICKERS_WITH_MISSING, "new"]),
            "accession_no": self.choice([self.written(accession)] * 12 + ["--", None]),
            "form_type": self.choice(FORMS),
            "filed_at": self.of(
                *[filed_at_local] * 6,
                f"{filed_at:%Y-%m-%dT%H:%M:%S}",
                f"{filed_at:%Y-%m-%d}",
                f"{filed_at}",
                None,
            ),
            "period_of_report": self.of(
                *map(str, PERIODS),
                "2024-09-30T23:00:00",
                "2024-02-30",
                "2024-3-1",
                None,
            ),
            "filing_url": self.choice([f"link/{accession}"] * 12 + [""]),
            "company_name": self.of("Acme", ""),
            "cik": self.choice(CIKS[6:] * 5 + CIKS[:2]),
            "primary_exchange": self.of("Feed Board", "", None),
        }

    def filing(self) -> dict:
        ticker, accession = self.choice(self.keys)
        statement_uri = f"store://filings/balance-sheet/{ticker}_{accession}.csv"
        row = {
            "ticker": self.choice([ticker] * 20 + [""]),
            "accession_number": self.choice([self.written(accession)] * 20 + ["-"]),
            "report_end_date": self.choice(PERIODS),
            "filed_date": START_DATE + timedelta(self.randrange(0, 450, 15)),
            "form_type": self.choice(FORMS[:12] * 3 + FORMS),
            "filing_url": self.choice([f"link/{accession}"] * 8 + ["link/000724", ""]),
            "sic": self.choice(SICS),
            "sector": self.of("S1", "S2", ""),
            "industry": self.of("I1", "I2", ""),
            "company_name": self.of("Acme", "acme", "Ärme"),
            "cik": self.choice(CIKS[:3] if ticker == "AAA" else CIKS[3:]),
            **{name: self.of(statement_uri, "", None) for name in URI_COLUMNS},
        }
        return self.some(row, 0.92)

    def lookup(self, ticker: str) -> dict:
        listing = {
            "cik": self.choice(CIKS),
            "sic": self.choice(SICS),
            "exchange_name": self.of("Listed Board", ""),
        }
        return {
            "ticker": ticker,
            "listings": self.of(
                [listing], [listing], [listing, listing], [None, listing], [], None
            ),
        }

    def profile(self, ticker: str) -> dict:
        return {
            "ticker": ticker,
            "cik": self.choice(CIKS),
            "sic": self.of("77", "", None),
            "exchange_name": self.of("Old", ""),
        }

    def fact(self):
        end_date = self.of(
            "2024-03-31",
            "2024-03-31",
            "2024-03-31T00:00:00",
            "2023-03-31",
            "2023-12-31",
            "2024-02-30",
            5,
        )
        member = {"dimension": self.of("axis", "axis", None), "value": "member"}
        fact = {
            "value": self.of(*NUMBERS, *NUMBERS[:7], 7, 0, 2.5, None, True, {"a": 1}),
            "unitRef": "usd",
            "period": self.of(
                self.some(
                    {
                        "startDate": self.of("2024-01-01", "2023-04-01"),
                        "endDate": end_date,
                    }
                ),
                {"instant": end_date},
                "Q1",
            ),
            **self.some(
                {
                    "segment": self.of(
                        member, member, [member, member], [], {}, None, "text"
                    )
                },
                0.4,
            ),
        }
        return self.choice([self.some(fact, 0.95)] * 15 + [None, 3, "text", [fact]])

    def statement(self):
        tags = {
            tag: self.of(
                *[[self.fact() for _ in range(self.randrange(5))]] * 4, self.fact()
            )
            for tag in TAGS
        }
        return self.choice(
            [self.some(tags, 0.6)] * 8
            + [[None, 4, self.some(tags, 0.3), tags], [], {}, None, "none"]
        )

    def document(self, accession: str) -> dict:
        def generate_shares_outstanding():
            return self.of(
                "50",
                40,
                0,
                0.0,
                "0",
                "",
                "see note",
                True,
                None,
                [],
                {},
                {"value": "25"},
                {"value": None},
                -0.5,
            )

        cover_page = {
            "DocumentType": self.of("10-K", "10-K/A", "10-Q", None),
            "DocumentPeriodEndDate": self.of(*["2024-03-31"] * 5, "--03-31"),
            "EntityCommonStockSharesOutstanding": generate_shares_outstanding(),
        }
        content = {
            "CoverPage": self.some(cover_page),
            "DocumentAndEntityInformation": self.of(
                {"EntityCommonStockSharesOutstanding": generate_shares_outstanding()},
                "none",
            ),
            "CommonStockSharesOutstanding": generate_shares_outstanding(),
            **{
                name: self.statement()
                for name in (
                    "StatementsOfIncome",
                    "BalanceSheets",
                    "StatementsOfCashFlows",
                )
            },
        }
        text = json.dumps(
            self.some(content, 0.92),
            indent=self.of(None, 1),
            ensure_ascii=self.of(True, False),
        )
        return {
            "filing_url": f"link/{accession}",
            "xbrl_json": self.choice(
                [text] * 22
                + [
                    f"\n {text} ",
                    text[:-9],
                    f"{text} x",
                    f"{text},{text}",
                    f"[{text}]",
                    "{}",
                    None,
                ]
            ),
            "pdf_status": self.of(200, 200, 200, 399, 400, None),
            "pdf_body": self.pdf_bytes() or None,
        }

    def pdf_bytes(self) -> bytes:
        valid_pdf = pdf(
            "Acme report",
            self.of(
                "The board lifts targets; café gains.", "The board warns of delays."
            ),
        )
        return self.of(
            *[valid_pdf] * 4,
            valid_pdf[:-8],
            b"<html>" + valid_pdf,
            b"%PDF-%%EOF".ljust(100),
            b"%PDF-\xff%%EOF".ljust(101),
            b"",
        )

    def statement_csv(self) -> str:
        columns = [
            *self.sample(list(FIGURES.values()), self.of(0, 7, 10)),
            "ticker",
            "period_end_date",
        ]
        columns += self.of([], [], ["Liabilities"], ['"odd, ""name"""'])
        self.shuffle(columns)
        cells = {column: self.choice(NUMBERS[:7] * 2 + NUMBERS) for column in columns}
        cells |= {
            "period_end_date": self.of(
                "2024-03-31 00:00:00+00:00", "2023-03-31", "soon"
            ),
            "ticker": self.of("X", "A\nB"),
        }
        row = ",".join(
            f'"{cell}"' if {",", "\n"} & set(cell) or self.random() < 0.02 else cell
            for cell in cells.values()
        )
        header = ",".join(columns)
        eol = self.of("\n", "\n", "\r\n")
        valid_csv = f"{header}{eol}{row}"
        malformed_csvs = [
            "",
            header + eol,
            f"{valid_csv},1{eol}",
            f"{header},ticker{eol}{row},X",
            f'{header}{eol}"cut',
        ]
        return self.choice(
            [valid_csv, valid_csv + eol, f"{valid_csv}{eol}1,2{eol}"] * 7
            + malformed_csvs
        )

    def analysis_text(self) -> str:
        lines = [
            "* Revenue: $35.4M; +7.9%; Accel from +3%",
            "* **revenue** : -$1,250k ; N/A ; decelerating from -2.5%",
            "* EPS: $0.52; 4 %; N/A",
            "* Debt: Not stated; 5; Accel from soon%",
            "* Op Income: $2B; +1%; Accel; more",
            "* Net Income:;;",
            "Sentiment: Pos; Tone: Assured: very.",
            "**sentiment** : NEG.; Tone: .",
            "Sentiment: Positive; Tone:",
            "Sentiment: Mix .",
            "* Outlook: Bullish on orders",
            "* Outlook: Bear; Catalyst: Permits..",
            "x; outlook:bull. ",
            "Outlook : Neu .",
            "My Outlook: Bull",
        ]
        return self.of("\n", "\r\n").join(self.choices(lines, k=self.of(0, 6, 9)))

    def headline_text(self) -> str:
        lines = [
            "* 2024-04-30: Company expands; update: talks; **Directional Impact**: Upward  ",
            "* Mid month: Café cuts; directional impact: DOWNWARD",
            "2024-02-30:; Directional Impact: Neutral",
            "No colon; Directional Impact: Upward",
            "* 2024-04-30: Cut; Directional Impact: Upw",
            "* Sentiment: Positive",
            "sentiment: negative ",
            "Sentiment:Neutral",
        ]
        text = self.of("\n", "\r\n").join(self.choices(lines, k=6))
        return self.of(
            text,
            text,
            text,
            " \t\r\n",
            "Received empty response\n",
            " Error: 429",
            "error: lower",
        )

    def objects(self) -> list[dict]:
        factories = {
            "pdf": self.pdf_bytes,
            "analysis": self.analysis_text,
            "headline": self.headline_text,
        }
        content_by_path = {
            "sec-pdf/": "",
            "README": "x",
            "sec-pdf/plain.pdf": pdf("x"),
            "sec-pdf/_01.pdf": pdf("x"),
            "a.b/c_": "",
        }
        for ticker, accession in [*self.keys, ("ZZZ", "9999"), ("ZZZ", ACCESSIONS[0])]:
            file_probability = self.of(0.0, 0.7, 0.9, 1.0)
            for kind, suffix in SUFFIXES.items():
                stem = f"{ticker}_{accession}"
                name_variants = [
                    stem + suffix.upper(),
                    f"tmp/{stem}{suffix}",
                    f"{stem}{suffix}.bak",
                    f"{stem}-1{suffix}",
                ]
                for file_name, probability in (
                    (stem + suffix, file_probability),
                    (self.of(*name_variants, stem.lower() + suffix), 0.25),
                ):
                    if self.random() < probability:
                        content_by_path[Layout().folder(kind) + file_name] = (
                            factories.get(kind, self.statement_csv)()
                        )
        return [
            make_object_row(path, content, self.moment())
            for path, content in content_by_path.items()
        ]

    def bar(self, index: int) -> dict:
        bar_time = self.of(
            self.moment(535, 550),
            self.moment(535, 550),
            self.moment(0, 560),
            self.moment(-3113, -3104),
        )
        utc_offset = self.of("Z", "", "Z", "-04:00", "+09:00", "+05:30")
        return {
            "bar_id": (index * 7) % 500,
            "fetched_at": instant("2025-06-25T05:00:00")
            + timedelta(days=self.of(0, 1, 2, 5)),
            "ticker": self.choice(
                [
                    *TICKERS_WITH_MISSING,
                    "NEW",
                    *(f"RARE{self.randrange(25)}" for _ in range(4)),
                ]
            ),
            "bar_time": self.choice(
                [f"{bar_time:%Y-%m-%dT%H:%M:%S}{utc_offset}"] * 12
                + [f"{bar_time:%Y-%m-%d}", "2025-06-01T24:00:00", None]
            ),
            **{
                name: self.choice([*NUMBERS[:7], *NUMBERS, None])
                for name in ("open_text", "close_text")
            },
            "volume_text": self.choice(VOLUMES),
        }

    def price(self) -> dict:
        ticker = self.choice([name for name in TICKERS_WITH_MISSING if name != "LONE"])
        return {
            "ticker": ticker,
            "price_time": self.choice(
                [self.moment(last=540 if ticker == "AAA" else 560)] * 30 + [None]
            ),
            **{
                name: self.choice(DOUBLES[:6] * 2 + DOUBLES)
                for name in ("open_price", "adj_close")
            },
            **self.some(
                {"high_price": self.choice(DOUBLES), "low_price": self.choice(DOUBLES)},
                0.5,
            ),
            "volume": self.of(100, 1200, 2**63 - 1, -5, None),
        }

    def ratios(self) -> dict:
        ticker, accession = self.choice(
            [*self.keys[:22], *self.keys[46:52], ("ZZZ", ACCESSIONS[30])]
        )
        return {
            "ticker": ticker,
            "accession_number": self.written(accession),
            "report_end_date": self.choice(PERIODS[:4]),
            "filed_date": self.of(
                START_DATE + timedelta(self.randrange(0, 450, 15)), None
            ),
            **{
                name: self.choice([*DOUBLES, self.lognormvariate(0, 4)])
                for name in (*RATIOS, "shares_outstanding")
            },
            "data_source": self.of("gcs", "gcs", "gcs", "none", None),
            "created_at": instant("2024-03-01")
            + timedelta(days=self.of(0, 0, 60, 200), hours=self.of(0, -1)),
        }

    def article(self, index: int) -> dict:
        return {
            "article_id": (index * 7) % 600,
            "ticker": self.choice(TICKERS_WITH_MISSING),
            "published_at": self.of(
                self.moment(-30, 450), self.moment(58, 63), self.moment(85, 95), None
            ),
            "outlet": self.of("Desk", "desk", "Wire", "", None),
            "headline": self.of(
                "Acme wins",
                "Acme cuts; more\nlines",
                "Acme meets",
                "acme meets",
                "📈" * 81,
                "x" * 80,
                "",
                None,
            ),
            "story": self.of("No further losses.", None),
            "relevance": self.choice(DOUBLES),
            "impact_label": self.of("Upward", "Downward", "Neutral", "upward", None),
        }
