"""Synthetic texts and DataFrames for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "It's  1,234.50 — isn't it?\r\n\r\n  We'll see.  ",
    "İstanbul ΟΔΟΣ Straße é ́x ﬁn",
    "汉字没有空格 😀👩‍👩‍👧   　 \x00\x1c\x1f\x85",
    "<|endoftext|> <s> ▁",
    "a" * 20_000,
    "word " * 30_000,
]

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "node version digest sketch row root size bucket rank weight score words ngrams odds family known paragraph shard "
    "block id vector offset start n_tokens token_ids decoded toxicity toxic language leaks sums rare word uses piece "
    "turns tokens key kept _hash _key_hash"
).split()


def prose(rng: random.Random, words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    )


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Return the enumerated edge-case texts, plus a duplicate row, a duplicate id with different text, and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (4, "another text"),
        (None, "no id here"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.create_map(F.lit("in"), F.lit("the way"))
            for name in [*CONFLICTING_COLUMNS, "a.b"]
        }
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
