"""Test the generic operators against brute-force Python results. All inputs, including malformed JSON, are synthetic."""

import json
import re
import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from filinglake.operators import joins, ranking, temporal
from filinglake.operators.clipping import sigma_clip
from filinglake.operators.components import connected_components
from filinglake.operators.flatten import (
    MAX_VARIANT_DEPTH,
    flag_json_objects,
    flatten_json,
)
from filinglake.operators.inference import run_inference
from filinglake.session import apply_default_settings
from tests.build import day
from tests.compare import assert_same_rows

START_DATE = day("1969-12-01")


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_as_of_join_matches_latest_date_within_tolerance_even_if_value_is_null(spark):
    rng = Random(1)
    series = {
        (key, START_DATE + timedelta(rng.randrange(90))): rng.choice([1.0, 2.0, None])
        for key in "ab" * 9
    }
    probes = [
        (key, START_DATE + timedelta(offset)) for key in "abc" for offset in range(95)
    ]
    rows = temporal.as_of_join(
        spark.createDataFrame(probes, "key string, asked date"),
        spark.createDataFrame(
            [(*key_date, value) for key_date, value in series.items()],
            "key string, day date, value double",
        ),
        {
            "now": F.col("asked"),
            "before": F.date_sub("asked", 20),
            "never": F.lit(None).cast("date"),
        },
        tolerance_days=7,
    ).collect()

    def get_expected_match(key, target):
        latest = max(
            (
                date
                for series_key, date in series
                if series_key == key and 0 <= (target - date).days <= 7
            ),
            default=None,
        )
        return latest, series.get((key, latest))

    assert len(rows) == len(probes)
    for row in rows:
        assert (row.now_date, row.now) == get_expected_match(row.key, row.asked)
        assert (row.before_date, row.before) == get_expected_match(
            row.key, row.asked - timedelta(20)
        )
        assert row.never_date is None


@pytest.mark.parametrize("days", [0, 7, 30])
def test_trailing_join_matches_each_date_in_window_exactly_once(spark, days):
    calendar = [("a", START_DATE + timedelta(offset)) for offset in range(70)]
    windows_df = spark.createDataFrame(calendar[::9] * 2, "key string, end date")
    events_df = temporal.prefilter_by_windows(
        spark.createDataFrame(calendar, "key string, day date"), windows_df, "day", days
    )
    pairs = sorted(
        (row.end, row.day)
        for row in temporal.trailing_join(windows_df, events_df, "day", days).collect()
    )
    assert pairs == [
        (end, date)
        for _, end in calendar[::9]
        for _, date in calendar
        if 0 <= (end - date).days <= days
    ]


def test_ranks_and_medians_are_exact_across_partitions(spread):
    rng = Random(2)
    groups = {
        "hot": [float(rng.randrange(60)) for _ in range(400)] + [7.0] * 200,
        "odd": [3.0, -1.0, 2.0],
        "one": [5.0],
    }
    df = spread.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value double",
    )
    ranks_df = ranking.compute_value_ranks(df, ["name"], "value")
    for row in ranks_df.collect():
        values = groups[row.name]
        assert (row.below, row.ties, row.total) == (
            sum(value < row.value for value in values),
            values.count(row.value),
            len(values),
        )
    medians = {
        name: (low, high)
        for name, low, high in ranking.compute_median_bounds(
            ranks_df, ["name"], "value"
        ).collect()
    }
    assert medians == {
        name: (statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("limit", [0, 10])
def test_queue_positions_follow_sort_order(spread, limit):
    queued = ranking.assign_queue_positions(
        spread.range(300), [F.desc("id")], limit
    ).collect()
    assert sorted((row.queue_position, row.id) for row in queued) == [
        (i + 1, 299 - i) for i in range(limit or 300)
    ]


def test_top_k_applies_map_side_limit(spark):
    top_df = ranking.top_k(
        spark.range(1000).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert sorted(row.id for row in top_df.collect()) == [996, 997, 998, 999]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_connected_components_resolves_long_chains_across_partitions(spread):
    nodes = Random(3).sample(range(1000), 400)
    chain, star = nodes[:300], nodes[300:]
    edges = [*zip(chain, chain[1:]), *((star[0], neighbor) for neighbor in star)]
    roots = dict(
        connected_components(
            spread.createDataFrame(edges * 2, "a int, b int"), local_nodes=20
        ).collect()
    )
    assert roots == {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark):
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "sha2(string(id), 256) AS load"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" in get_final_plan(joins.lookup(skewed_df, counts_df, ["key"]))
    assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "key", "left"))


def test_join_dimension_broadcasts_small_tables_and_salts_large_tables(
    spark, shuffling
):
    def build_join(session):
        fact_df = session.range(5000).selectExpr(
            "id", "if(id < 4000, 0, nullif(id % 7, 6)) AS key"
        )
        return joins.join_dimension(
            fact_df,
            session.range(4).selectExpr("id AS key", "-id AS value"),
            ["key"],
            "left",
            "id",
        )

    broadcast_df = build_join(spark)
    salted_df = build_join(shuffling)
    assert "BroadcastHashJoin" in get_final_plan(broadcast_df)
    assert re.search(r"SortMergeJoin \[.*_salt", get_final_plan(salted_df))
    assert all(
        "[_hot#" in line
        for line in get_final_plan(salted_df).splitlines()
        if "BroadcastHashJoin" in line
    )
    assert broadcast_df.orderBy("id").collect() == salted_df.orderBy("id").collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_distributes_hot_key_and_matches_plain_join(spread, how):
    skewed_df = spread.range(12_000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN -1 WHEN id < 10000 THEN id END AS key"
    )
    lookup_df = spread.range(-1, 9000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_lookup(skewed_df, lookup_df, ["key"], how, ["id"])
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


@pytest.mark.parametrize("session", ["spark", "shuffling"])
def test_prefilter_returns_exactly_the_matching_rows(request, session):
    spark = request.getfixturevalue(session)
    filtered_df = joins.prefilter(spark.range(1_000_000), spark.range(0, 1_000_000, 5))
    matched_count, unmatched_count = filtered_df.select(
        F.count_if(F.col("id") % 5 == 0), F.count_if(F.col("id") % 5 != 0)
    ).first()
    assert matched_count == 200_000
    assert unmatched_count == 0


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_prefilter_shuffles_few_rows_when_keys_exceed_broadcast_threshold(
    spark, how, nulls_match
):
    session = spark.newSession()
    session.conf.set(joins.BROADCAST_BYTES, "10000")
    df = session.range(100_000).selectExpr("nullif(id DIV 2, 0) AS key")
    keys_df = session.range(0, 100_000, 50).selectExpr("nullif(id, 0) AS key")
    key = F.struct("key") if nulls_match else F.col("key")
    filtered_df = joins.prefilter(df, keys_df.select(key), key, how=how)

    matching_keys = set(range(0 if nulls_match else 50, 50_000, 50))
    expected = [
        i // 2
        for i in range(100_000)
        if (i // 2 in matching_keys) == (how == "left_semi")
    ]
    assert sorted(value or 0 for (value,) in filtered_df.collect()) == expected
    leaves = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
    )
    shuffle_stages = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        0
        < sum(
            int(str(stage.getRuntimeStatistics().rowCount().get()))
            for stage in shuffle_stages
        )
        < 6_000
    )


def test_sigma_clip_stops_at_max_passes_and_keeps_constant_groups(spark):
    rows = [("tail", value) for value in [1.0, 2.0] * 20 + [1e2, 1e4, 1e6]] + [
        ("flat", 0.1)
    ] * 30
    outliers_df = sigma_clip(
        spark.createDataFrame(rows, "name string, value double"),
        "name",
        "value",
        3,
        max_passes=2,
    )
    assert sorted((row.round_no, row.value) for row in outliers_df.collect()) == [
        (1, 1e6),
        (2, 1e4),
    ]


def test_flatten_json(spark):
    documents = {
        "mixed": json.dumps(
            {
                "a.b": 1,
                "a": {"b": [True, None, [1, "é"], {}, {"c": "x\ud800"}], "e": []},
                "big": 10**40,
                "": 2.5,
            }
        ),
        "deep": '{"k":' * 600 + '"end"' + "}" * 600,
        "list": "[1]",
        "cut": '{"a": 1',
        "constant": '{"a": NaN}',
        "missing": None,
    }
    rows = flatten_json(
        spark.createDataFrame(list(documents.items()), "name string, text string"),
        "name",
        "text",
    ).collect()
    mixed_leaves = {
        "a.b": "1",
        "a.b.0": "true",
        "a.b.1": None,
        "a.b.2": r'[1,"\u00e9"]',
        "a.b.4.c": "x?",
        "big": str(10**40),
        "": "2.5",
    }
    assert sorted(map(tuple, rows)) == [
        ("deep", ".".join("k" * 600), "end"),
        *(("mixed", *leaf) for leaf in sorted(mixed_leaves.items())),
    ]


def test_flatten_json_preserves_numeric_literals_and_handles_deep_and_wide_documents(
    spark,
):
    numbers = {"a": "1e999", "b": "12345678901234567.89", "c": "9" * 5000, "d": "-0.10"}
    documents = {
        "numbers": "{"
        + ", ".join(f'"{key}": {text}' for key, text in numbers.items())
        + "}",
        "deep": '{"k":' * 20_000 + "1" + "}" * 20_000,
        "wide": json.dumps({"k": list(range(30_000))}),
    }
    flattened_df = flatten_json(
        spark.createDataFrame(list(documents.items()), "name string, text string"),
        "name",
        "text",
    )
    expected = (
        numbers
        | {".".join("k" * 20_000): "1"}
        | {f"k.{i}": str(i) for i in range(30_000)}
    )
    assert {row.leaf_path: row.leaf_text for row in flattened_df.collect()} == expected


@pytest.mark.parametrize(
    "beside", [{}, {"big": 10**40}], ids=["variant", "beyond a variant"]
)
def test_flatten_json_returns_same_leaves_within_and_beyond_variant_limits(
    spark, beside
):
    value = {
        "a": [None, False, [], [{"b": 1, "c": [2]}], {}, {"": '"é\n'}],
        "n": -(10**30),
        "x": 0.25,
        "s": "null",
    }
    leaves = {
        "a.0": None,
        "a.1": "false",
        "a.2": "[]",
        "a.3": '[{"b":1,"c":[2]}]',
        "a.5.": '"é\n',
    }
    leaves |= {"n": str(-(10**30)), "x": "0.25", "s": "null"}
    documents = [(-1, "{}"), (-2, '{"k": 1, "k": 2}')]
    expected = {(-2, "k"): "2"}
    for depth in range(MAX_VARIANT_DEPTH + 2):
        documents.append((depth, json.dumps(value | beside, indent=depth % 2 or None)))
        expected |= {
            (depth, "k." * depth + path): text for path, text in leaves.items()
        }
        expected |= {(depth, path): str(number) for path, number in beside.items()}
        value = {"k": value}
    rows = flatten_json(
        spark.createDataFrame(documents, "path int, value string"), "path", "value"
    ).collect()
    assert (
        len(rows) == len(expected)
        and {(doc_id, path): text for doc_id, path, text in rows} == expected
    )


def test_flatten_json_normalizes_only_documents_exactly_representable_as_variant(spark):
    fields = '"a": 1.50, "b": -0, "c": 100, "d": "2.0", "e": [[{"z": 1.0, "y": "é"}]]'
    nested_json = '{"k":' * MAX_VARIANT_DEPTH + "{}" + "}" * MAX_VARIANT_DEPTH
    documents = [
        (1, f"{{{fields}}}"),
        (2, f'{{{fields}, "f": 1e2}}'),
        (3, f'{{{fields}, "f": {nested_json}}}'),
    ]
    rows = flatten_json(
        spark.createDataFrame(documents, "no int, text string"), "no", "text"
    ).collect()
    exact, inexact, too_deep = (
        {path: text for doc_id, path, text in rows if doc_id == target_id}
        for target_id in (1, 2, 3)
    )
    assert exact == {
        "a": "1.5",
        "b": "0",
        "c": "100",
        "d": "2.0",
        "e.0": '[{"y":"é","z":1}]',
    }
    assert too_deep == {
        "a": "1.50",
        "b": "-0",
        "c": "100",
        "d": "2.0",
        "e.0": r'[{"z":1.0,"y":"\u00e9"}]',
    }
    assert inexact == too_deep | {"f": "1e2"}


def test_flatten_json_preserves_null_and_duplicate_keys_across_batches(
    spark, monkeypatch
):
    monkeypatch.setattr("filinglake.operators.flatten.LEAVES_PER_BATCH", 2)
    # The malformed JSON strings are synthetic test data.
    documents = [
        (None, '{"a": ""}'),
        *[("x", '{"": {"": null}, "b": 1}')] * 2,
        ("y", None),
        ("y", ""),
        ("z", "{"),
    ]
    flattened_df = flatten_json(
        spark.createDataFrame(documents, "name string, text string").coalesce(1),
        "name",
        "text",
    )
    expected = [(None, "a", ""), *[("x", ".", None), ("x", "b", "1")] * 2]
    assert sorted(map(tuple, flattened_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_flag_json_objects_matches_strict_parser(spark):
    rng = Random(0)
    valid_json = ' {"a": [1, -2.5e3, [true, {}], {"b:,": null}], "": "x\\"\\u00e9", "c": {"d": []}}\n'
    texts = {
        valid_json,
        valid_json + valid_json,
        valid_json + "x",
        "",
        "{}",
        "}",
        '{"a": 1}}',
    }
    for _ in range(3000):
        pos = rng.randrange(len(valid_json))
        texts.add(
            valid_json[:pos]
            + rng.choice(["", *'{}[],:"0 \\\t'])
            + valid_json[pos + rng.randrange(3) :]
        )

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    flagged_df = flag_json_objects(
        spark.createDataFrame([(text,) for text in texts], "text string"),
        "text",
        "flag",
    )
    assert dict(flagged_df.collect()) == {text: is_json_object(text) for text in texts}


def test_run_inference_retries_failed_calls_and_isolates_errors_per_row(spark):
    calls = []

    def fake_model(request):
        calls.append(request)
        if request == "bad" or (request == "flaky" and calls.count(request) < 3):
            raise RuntimeError("no answer")
        return request.upper()

    requests_df = spark.createDataFrame(
        list(enumerate(["good", "flaky", "bad", " ", None])), "no int, request string"
    )
    assert [
        tuple(row)[1:]
        for row in run_inference(requests_df, fake_model).orderBy("no").collect()
    ] == [
        ("GOOD", None),
        ("FLAKY", None),
        (None, "RuntimeError('no answer')"),
        (None, "the model gave an empty answer"),
        (None, None),
    ]
