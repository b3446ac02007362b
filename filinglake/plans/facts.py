"""Statement facts: one typed row per statement file, with its value columns as a map of ``amounts``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions.numbers import number
from filinglake.functions.paths import Layout
from filinglake.functions.times import parse_date
from filinglake.operators.rows import first_match
from filinglake.plans import statements
from filinglake.plans.statements import FIGURES, IDENTIFIER_COLUMNS
from filinglake.schemas import FILE_METADATA_COLUMNS, FILING_KEY

STATEMENT_KEY = [*FILING_KEY, "statement_name"]


def from_files(objects: DataFrame, layout: Layout) -> DataFrame:
    """Parse each statement file into one row. Unreadable files have a ``problem`` and null amounts."""
    cells = F.map_filter(
        F.map_from_arrays("header", "cells"),
        lambda name, _: ~name.isin(*IDENTIFIER_COLUMNS),
    )
    is_readable = F.isnull("problem")
    return statements.parse_files(objects, layout).select(
        *FILE_METADATA_COLUMNS,
        *STATEMENT_KEY,
        F.when(is_readable, parse_date(statements.cell("period_end_date"))).alias(
            "period_end_date"
        ),
        F.when(
            is_readable, F.transform_values(cells, lambda _, text: number(text))
        ).alias("amounts"),
        "problem",
    )


def diff_file_states(listing: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the symmetric difference of listed and stored file states. ``is_listed`` marks those from the listing."""
    listed = listing.selectExpr(*FILE_METADATA_COLUMNS, "true AS is_listed")
    states = listed.union(stored.selectExpr(*FILE_METADATA_COLUMNS, "false")).groupBy(
        *FILE_METADATA_COLUMNS
    )
    source_flags = states.agg(
        F.max("is_listed").alias("is_listed"), (~F.min("is_listed")).alias("is_stored")
    )
    return source_flags.filter("is_listed != is_stored").drop("is_stored")


def diff_amounts(df: DataFrame) -> DataFrame:
    """Return the amounts inserted, updated or deleted between old and ``is_new`` rows. Null amounts count as absent."""

    def get_amounts(is_new: bool) -> Column:
        return F.coalesce(
            F.any_value(F.when(F.col("is_new") == is_new, F.col("amounts")), True),
            F.create_map(),
        )

    paired = df.groupBy(*STATEMENT_KEY).agg(
        get_amounts(False).alias("old"), get_amounts(True).alias("new")
    )
    zipped = F.map_zip_with(
        "old",
        "new",
        lambda _, old, new: F.struct(old.alias("old_amount"), new.alias("new_amount")),
    )
    exploded = paired.select(
        *STATEMENT_KEY, F.explode(zipped).alias("column_name", "pair")
    )
    change_kind = first_match(
        {"insert": F.isnull("pair.old_amount"), "delete": F.isnull("pair.new_amount")},
        "update",
    )
    changed = exploded.filter("NOT pair.old_amount <=> pair.new_amount")
    return changed.select(
        *STATEMENT_KEY, "column_name", change_kind.alias("change_kind"), "pair.*"
    )


def values(facts: DataFrame) -> DataFrame:
    """Return one row per readable file and value column, with its column_name and amount."""
    return (
        _filter_readable(facts)
        .select("*", F.explode("amounts").alias("column_name", "amount"))
        .drop("amounts")
    )


def extract_figures(facts: DataFrame) -> DataFrame:
    """Extract the twelve figures for each filing with a readable file."""
    figure_amounts = F.array(*(F.col("amounts")[name] for name in FIGURES.values()))
    return statements.merge_file_figures(
        _filter_readable(facts).withColumn("picked", figure_amounts)
    )


def _filter_readable(facts: DataFrame) -> DataFrame:
    return facts.filter("problem IS NULL").withColumn(
        "merge_order", statements.merge_order("statement_name")
    )
