"""Parse, merge and render statement files: one CSV per filing and statement, with one data row and a column per tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import csv
from filinglake.functions.numbers import number, format_double
from filinglake.functions.paths import Layout
from filinglake.functions.text import snake_case
from filinglake.functions.times import parse_date
from filinglake.operators.rows import with_columns_evaluated_once, first_match
from filinglake.plans.artifacts import filter_by_naming_convention
from filinglake.schemas import FILE_METADATA_COLUMNS, FILING_KEY, STATEMENTS
from filinglake.session import materialize

# Columns that identify a statement. All others hold values.
IDENTIFIER_COLUMNS = (
    "ticker",
    "accession_number",
    "period_end_date",
    "filing_date",
    "reported_currency",
    "bq_report_end_date",
)

# Maps each figure required by the ratios to its source column in the statements.
FIGURES = {
    "revenue": "revenuefromcontractwithcustomerexcludingassessedtax",
    "cost": "costofrevenue",
    "operating_income": "operatingincomeloss",
    "net_income": "netincomeloss",
    "liabilities": "liabilities",
    "equity": "stockholdersequity",
    "current_assets": "assetscurrent",
    "current_liabilities": "liabilitiescurrent",
    "inventory": "inventorynet",
    "shares": "shares_outstanding",
    "operating_cash": "netcashprovidedbyusedinoperatingactivities",
    "capex": "paymentstoacquireotherproductiveassets",
}


def parse_files(objects: DataFrame, layout: Layout) -> DataFrame:
    """Parse each statement file's ``header`` and first row of ``cells``, setting ``problem`` if it is malformed."""
    header_line, data_line = csv.extract_header_and_first_record(
        F.col("payload").cast("string")
    )
    lines = with_columns_evaluated_once(
        filter_by_naming_convention(objects, layout, *STATEMENTS),
        header_line=header_line,
        data_line=data_line,
    )
    parsed_files = with_columns_evaluated_once(
        lines,
        header=csv.cells(F.col("header_line")),
        cells=csv.cells(F.col("data_line")),
    )
    error_conditions = {
        "no_data_row": F.expr("data_line = ''"),
        "repeated_column": F.expr("size(array_distinct(header)) < size(header)"),
        "wrong_cell_count": F.expr("size(cells) != size(header)"),
    }
    return parsed_files.select(
        *FILE_METADATA_COLUMNS,
        *FILING_KEY,
        F.col("kind").alias("statement_name"),
        merge_order("kind").alias("merge_order"),
        "header",
        "cells",
        first_match(error_conditions).alias("problem"),
    )


def parse_readable_files(objects: DataFrame, layout: Layout) -> DataFrame:
    """Parse statement files, keeping those with unique column names and a first data row of matching length."""
    return parse_files(objects, layout).filter("problem IS NULL")


def merge_order(statement_col: str) -> Column:
    """Return a statement's 1-based position in the order used to merge a filing's statements."""
    return F.array_position(F.lit(list(STATEMENTS)), F.col(statement_col)).cast("int")


def cell(name: str) -> Column:
    """Return the cell for a header name, or null if the file has no such column."""
    return F.expr(f"get(cells, int(array_position(header, '{name}')) - 1)")


def values(files: DataFrame) -> DataFrame:
    """Unpivot valid files to one row per value column, parsing numeric cells into ``amount``.

    A malformed file yields a single row with its key and ``problem``, but no column name or amount.
    """
    unpivot_expr = "inline(if(problem IS NULL, arrays_zip(header, cells), array(NULL))) AS (column_name, cell)"
    return (
        files.withColumn("period_end_date", parse_date(cell("period_end_date")))
        .selectExpr("*", unpivot_expr)
        .filter(
            F.isnull("column_name") | ~F.col("column_name").isin(*IDENTIFIER_COLUMNS)
        )
        .select(
            *FILING_KEY,
            "statement_name",
            "column_name",
            number("cell").alias("amount"),
            "period_end_date",
            "merge_order",
            "problem",
        )
    )


def merge_statement_values(files: DataFrame) -> DataFrame:
    """Merge each filing's columns across statements, returning both the last amount and the last non-null amount."""
    merged = (
        values(files)
        .groupBy(*FILING_KEY, "column_name")
        .agg(
            F.expr("max_by(amount, merge_order) AS last_wins_amount"),
            _last_number("amount").alias("merged_amount"),
            _last_number("amount", "merge_order").alias("source_statement"),
            F.expr("coalesce(min(amount) != max(amount), false) AS has_conflict"),
        )
    )
    return merged.withColumn(
        "source_statement",
        F.try_element_at(F.lit(list(STATEMENTS)), "source_statement"),
    )


def build_merged_records(files: DataFrame) -> DataFrame:
    """Merge each filing's numeric values into an ``entries`` array of (column_name, amount).

    Each file is reduced to a map before the shuffle, and a filing has at most three files.
    """
    amounts_by_column = F.map_filter(
        F.transform_values(
            F.map_from_arrays("header", "cells"), lambda _, text: number(text)
        ),
        lambda name, amount: amount.isNotNull() & ~name.isin(*IDENTIFIER_COLUMNS),
    )
    merge_expr = """aggregate(
        array_sort(layers, (a, b) -> a.merge_order - b.merge_order).numbers,
        CAST(map() AS map<string, double>),
        (below, above) -> map_concat(map_filter(below, (name, amount) -> NOT map_contains_key(above, name)), above)
    )"""
    statement_maps = F.collect_list(
        F.struct("merge_order", amounts_by_column.alias("numbers"))
    ).alias("layers")
    return (
        files.groupBy(*FILING_KEY)
        .agg(statement_maps)
        .selectExpr(
            *FILING_KEY,
            f"CAST(map_entries({merge_expr}) AS array<struct<column_name: string, amount: double>>) AS entries",
        )
    )


def extract_figures(files: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Extract the twelve figures for each filing with a valid file, plus any extra aggregates over its files.

    The figures are projected from each file before aggregation to reduce shuffle size.
    """
    figure_values = F.transform(F.array(*map(cell, FIGURES.values())), number)
    return merge_file_figures(
        with_columns_evaluated_once(files, picked=figure_values), *extra_aggs
    )


def merge_file_figures(files: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge the per-file ``picked`` arrays, which follow ``FIGURES`` order, into one row of figures per filing."""
    return files.groupBy(*FILING_KEY).agg(
        F.expr("bit_count(bit_or(shiftleft(1, merge_order))) AS statement_count"),
        *(
            _last_number(f"picked[{position}]").alias(name)
            for position, name in enumerate(FIGURES)
        ),
        *extra_aggs,
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Compute file and ticker counts, numeric coverage and value range per statement and column."""
    # Append a null-named sentinel column to every file. Its profile row gives the statement's total file count.
    column_values = values(
        files.withColumn("header", F.expr("array_append(header, string(NULL))"))
    )
    profile = column_values.groupBy("statement_name", "column_name").agg(
        F.count("*").alias("file_count"),
        F.count("amount").alias("valid_count"),
        F.expr("count_if(amount IS NULL) AS null_count"),
        F.expr("count(DISTINCT if(amount IS NULL, NULL, ticker)) AS ticker_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    profile = materialize(profile)
    statement_totals = profile.filter("column_name IS NULL").selectExpr(
        "statement_name", "file_count AS total"
    )
    return (
        profile.dropna(subset="column_name")
        .join(F.broadcast(statement_totals), "statement_name")
        .selectExpr(
            *profile.columns[:-2],
            "valid_count / total AS coverage",
            "min_amount",
            "max_amount",
        )
    )


def file_path(layout: Layout) -> Column:
    """Return the storage path for a row's statement."""
    return F.coalesce(
        *(
            F.when(F.col("statement_name") == name, layout.path(name))
            for name in STATEMENTS
        )
    )


def render_files(statements: DataFrame, layout: Layout) -> DataFrame:
    """Serialize each extracted statement to a CSV ``payload`` with its ``object_path``.

    Tags become snake_case columns. On a name collision, the tag that sorts first is kept, and identifier columns take
    precedence over any tag. A statement without tags still produces a file. Only balance sheets report the share count.
    """

    def format_utc_midnight(date_col: str) -> Column:
        return F.concat(F.col(date_col).cast("string"), F.lit(" 00:00:00+00:00"))

    fixed_cols = {
        "ticker": csv.quote_field(F.col("ticker")),
        "accession_number": csv.quote_field(F.col("accession_number")),
        "period_end_date": format_utc_midnight("period_end_date"),
        "filing_date": format_utc_midnight("filed_date"),
        "shares_outstanding": F.when(
            F.col("statement_name") == "balance_sheet",
            format_double(F.col("shares_outstanding")),
        ),
    }
    normalized_tags = F.transform(
        "amounts",
        lambda entry: F.struct(
            snake_case(entry["tag"]).alias("name"), entry.alias("entry")
        ),
    )
    valid_tags = F.sort_array(
        F.filter(
            normalized_tags,
            lambda item: ~item["name"].isin(*fixed_cols, *IDENTIFIER_COLUMNS),
        )
    )
    deduped_tags = F.filter(
        "usable",
        lambda item, index: ~item["name"].eqNullSafe(
            F.get("usable", index - 1)["name"]
        ),
    )
    amounts = F.transform(
        "winners", lambda item: format_double(item["entry"]["amount"])
    )
    header = F.concat_ws(",", "winners.name", F.lit(",".join(fixed_cols)))
    row = F.array_join(F.concat(amounts, F.array(*fixed_cols.values())), ",", "")
    return (
        with_columns_evaluated_once(statements, usable=valid_tags)
        .withColumn("winners", deduped_tags)
        .select(
            *FILING_KEY,
            "statement_name",
            file_path(layout).alias("object_path"),
            F.format_string("%s\n%s\n", header, row).cast("binary").alias("payload"),
        )
    )


def _last_number(amount_expr: str, wanted: str | None = None) -> Column:
    """Return the last non-null amount in merge order, or the ``wanted`` expression from that same statement."""
    return F.expr(
        f"max_by({wanted or amount_expr}, if({amount_expr} IS NULL, NULL, merge_order))"
    )
