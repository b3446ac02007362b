"""Compare sketch-based queries with exact results, and flattened documents with DuckDB's json_tree output."""

import bisect
import json
from datetime import timedelta

import pytest

from filinglake.plans import prices as price_plans
from filinglake.queries import documents, prices, ratios
from filinglake.queries.shared_sql import statement
from tests.build import instant, land_tables
from tests.compare import assert_same_rows, to_records, run_sql


@pytest.fixture(params=["given", "odd"])
def folder(request, data_dir, odd_folder) -> str:
    return str(odd_folder if request.param == "odd" else data_dir / "sf0.01")


def test_sector_quantiles_are_within_rank_error_bound(spark, folder):
    sql = """SELECT sector, ratio_name, list(ratio_value ORDER BY ratio_value) AS ordered
        FROM ratio_values LEFT JOIN filings USING (ticker, accession_number) GROUP BY ALL"""
    exact = {
        (row["sector"], row["ratio_name"]): row["ordered"]
        for row in to_records(run_sql(statement(sql), folder))
    }
    rows = ratios.approx_sector_ratio_quantiles(spark, folder).collect()
    assert len(rows) == len(exact)
    for sector, ratio_name, count, *estimates in rows:
        sorted_values = exact[sector, ratio_name]
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            ranks = range(
                bisect.bisect_left(sorted_values, estimate) + 1,
                bisect.bisect_right(sorted_values, estimate) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_monthly_coverage_is_within_five_percent(spark, folder):
    sql = """SELECT coalesce(month, 'all'), count(*), count(DISTINCT ticker), count(DISTINCT (ticker, price_date))
        FROM (SELECT *, strftime(price_date, '%Y-%m') AS month FROM prices WHERE isfinite(adj_close))
        GROUP BY ROLLUP (month)"""
    exact = sorted(
        tuple(row.values()) for row in to_records(run_sql(statement(sql), folder))
    )
    estimated = sorted(prices.approx_monthly_coverage(spark, folder).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    epoch_seconds = int(
        (instant("2024-01-01") - instant("1970-01-01")) / timedelta(seconds=1)
    )
    prices_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "string(id) AS ticker",
        f"timestamp_seconds({epoch_seconds}) AS price_time",
        "1D AS adj_close",
    )
    baseline_df, duplicated_df = (
        price_plans.estimate_monthly_coverage(df)
        for df in (prices_df, prices_df.union(prices_df).repartition(7))
    )
    assert_same_rows(baseline_df, duplicated_df, ignoring=("row_count",))


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def make_tags(doc_id: int) -> list[str]:
        common_tags = [
            name
            for name, interval in (("Always", 1), ("Often", 4), ("Seldom", 20))
            if doc_id % interval == 0
        ]
        return [*common_tags, *(f"Own{doc_id}x{i}" for i in range(100))]

    document_rows = [
        {
            "filing_url": str(doc_id),
            "xbrl_json": json.dumps(
                {"BalanceSheets": dict.fromkeys(make_tags(doc_id))}
            ),
        }
        for doc_id in range(600)
    ]
    total = 600 * 100 + 600 + 150 + 30
    rows = documents.approx_frequent_tags(
        spark, land_tables(tmp_path, filing_documents=document_rows)
    ).collect()
    assert {row.total_occurrences for row in rows} == {total}
    assert {row.tag: row.estimated_count for row in rows} == pytest.approx(
        {"Always": 600, "Often": 150}, abs=0.001 * total
    )


def test_frequent_tags_respect_both_thresholds(spread, folder):
    exact = dict(
        row.values()
        for row in to_records(
            run_sql(statement("SELECT tag, count(*) FROM tags GROUP BY ALL"), folder)
        )
    )
    total = sum(exact.values())
    estimated = {
        row.tag: row.estimated_count
        for row in documents.approx_frequent_tags(spread, folder).collect()
    }
    assert {
        tag for tag, count in exact.items() if count >= 0.002 * total
    } <= estimated.keys()
    assert all(
        exact[tag] >= 0.001 * total >= abs(count - exact[tag])
        for tag, count in estimated.items()
    )


def test_flattened_documents_contain_every_leaf(spark, data_dir):
    sql = r"""SELECT filing_url, node.value ->> '$' AS leaf_text, count(*) AS count FROM intact, json_tree(doc) node
        WHERE node.type NOT IN ('OBJECT', 'ARRAY') GROUP BY ALL"""
    folder = str(data_dir / "sf0.001")
    leaves_df = documents.xbrl_flatten_paths(spark, folder)
    assert_same_rows(
        leaves_df.groupBy("filing_url", "leaf_text").count(),
        run_sql(statement(sql), folder),
    )
