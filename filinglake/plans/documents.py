"""Parse XBRL statement documents, extract their tags and facts, and select one value per tag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import xbrl
from filinglake.functions.numbers import number
from filinglake.functions.text import normalize_cik, snake_case
from filinglake.functions.times import parse_date
from filinglake.operators.flatten import flag_json_objects
from filinglake.operators.joins import lookup, salted_lookup
from filinglake.operators.rows import (
    with_columns_evaluated_once,
    first_match,
    partial_merge_key,
)
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

TAG_KEY = ["filing_url", "statement_name", "tag"]


def parse(documents: DataFrame) -> DataFrame:
    """Return each URL and raw JSON with the parsed ``document`` (null if missing or malformed) and period_end_date."""
    parsed = with_columns_evaluated_once(
        documents.select("filing_url", "xbrl_json"),
        document=xbrl.parse_document("xbrl_json"),
    )
    return parsed.withColumn("period_end_date", xbrl.period_end("document"))


def filter_valid(documents: DataFrame) -> DataFrame:
    """Parse the documents and drop those that fail to parse."""
    return parse(documents).filter("document IS NOT NULL")


def with_failure_reason(unparsed: DataFrame) -> DataFrame:
    """Add the ``reason`` each xbrl_json failed to parse: ``broken`` or ``beyond_parser_limits``."""
    reason = first_match({"beyond_parser_limits": F.col("is_valid")}, "broken")
    return (
        flag_json_objects(unparsed, "xbrl_json", "is_valid")
        .withColumn("reason", reason)
        .drop("is_valid")
    )


def explode_tags(parsed: DataFrame) -> DataFrame:
    """Return one row per document, statement and tag, with the tag's ``facts`` array."""
    statements = parsed.select(
        "*",
        F.explode(xbrl.statement_facts("document")).alias(
            "statement_name", "statement"
        ),
    )
    return statements.select("*", F.explode("statement").alias("tag", "facts")).drop(
        "document", "statement"
    )


def explode_facts(parsed: DataFrame) -> DataFrame:
    """Return one row per fact, with its value, period and segment information."""
    facts = explode_tags(parsed).select(
        *TAG_KEY, F.posexplode("facts").alias("fact_no", "fact")
    )
    return facts.filter("fact IS NOT NULL").select(
        *TAG_KEY,
        "fact_no",
        number("fact.value").alias("amount"),
        F.isnotnull("fact.value").alias("has_value"),
        F.col("fact.unitRef").alias("unit_ref"),
        parse_date("fact.period.startDate").alias("start_date"),
        parse_date("fact.period.endDate").alias("end_date"),
        parse_date("fact.period.instant").alias("instant_date"),
        xbrl.segment_count(F.col("fact.segment")).alias("segment_count"),
        _is_unsegmented(F.col("fact.segment")).alias("is_whole_company"),
    )


def summarize_tag_names(parsed: DataFrame) -> DataFrame:
    """Return each distinct tag's column name, its document count, and the number of tags sharing that column name."""
    document_tags = parsed.select(F.explode(F.array_distinct(_all_tags())).alias("tag"))
    tags = materialize(
        document_tags.groupBy("tag").agg(
            snake_case("tag").alias("column_name"), F.count("*").alias("document_count")
        )
    )
    name_counts = tags.dropna(subset="column_name").groupBy("column_name").count()
    return lookup(tags, name_counts, ["column_name"]).selectExpr(
        *tags.columns, "coalesce(count, 0) AS tags_with_name"
    )


def find_frequent_tags(parsed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find tags with at least ``min_share`` of all occurrences in a single pass, using a frequent-items sketch.

    The sketch size is independent of tag cardinality. Its error is under a quarter of ``min_share``, so a threshold of
    three quarters keeps every qualifying tag and none below half of ``min_share``.
    """
    max_tags = int(2 / min_share)
    tags = parsed.select(F.explode(_all_tags()).alias("tag")).select(
        "tag", partial_merge_key()
    )
    sketches = tags.groupBy("task_group").agg(
        F.expr(f"approx_top_k_accumulate(tag, {8 * max_tags}) AS sketch"),
        F.count("*").alias("occurrences"),
    )
    # Group by a constant so that empty partitions emit no rows, because combining zero sketches fails.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {8 * max_tags}) AS sketch"),
        F.sum("occurrences").alias("total"),
    )
    top_tags = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_tags})) AS (tag, estimated_count)",
        "total AS total_occurrences",
    )
    return top_tags.filter(
        F.col("estimated_count") >= 0.75 * min_share * F.col("total_occurrences")
    )


def select_consolidated_facts(parsed: DataFrame) -> DataFrame:
    """Select one fact per tag and record the rule that selected it."""
    selected = with_columns_evaluated_once(
        explode_tags(parsed),
        chosen=xbrl.select_fact(F.col("facts"), F.col("period_end_date")),
    )
    rules = {
        "period_match": ~F.col("chosen.other_period"),
        "segmented": F.col("chosen.segmented"),
    }
    return selected.filter("chosen IS NOT NULL").select(
        *TAG_KEY,
        number("chosen.value").alias("amount"),
        "chosen.fact_no",
        first_match(rules, "unsegmented").alias("chosen_by"),
        F.size(F.array_compact("facts.value")).alias("candidate_count"),
    )


def get_unsegmented_values(parsed: DataFrame) -> DataFrame:
    """Return each tag's unsegmented amount for the reporting period.

    If several durations end on the period end date, use the longest for annual reports and the shortest otherwise.
    """
    is_annual = xbrl.get_cover_field("document", "DocumentType").startswith("10-K")
    dated = parsed.dropna(subset="period_end_date").withColumn(
        "span_sign", F.when(is_annual, -1).otherwise(1)
    )

    def build_candidate(fact: Column, index: Column) -> Column:
        period = fact["period"]
        segment = fact["segment"]
        amount = number(fact["value"])
        end_date = F.coalesce(
            parse_date(period["endDate"]), parse_date(period["instant"])
        )
        days = F.coalesce(
            F.datediff("period_end_date", parse_date(period["startDate"])), F.lit(0)
        )
        candidate = F.struct(
            days * F.col("span_sign"),
            index.alias("fact_no"),
            days.alias("period_days"),
            amount.alias("amount"),
        )
        return F.when(
            _is_unsegmented(segment)
            & (end_date == F.col("period_end_date"))
            & amount.isNotNull(),
            candidate,
        )

    selected = with_columns_evaluated_once(
        explode_tags(dated), chosen=F.array_min(F.transform("facts", build_candidate))
    )
    return selected.filter("chosen IS NOT NULL").select(
        *TAG_KEY, "chosen.amount", "chosen.period_days", "chosen.fact_no"
    )


def extract_share_counts(parsed: DataFrame) -> DataFrame:
    """Extract each document's share count and its source within the document."""
    return with_columns_evaluated_once(
        parsed, found=xbrl.share_count("document")
    ).select("filing_url", "period_end_date", "found.*")


def build_extracts(parsed: DataFrame, *extra_columns: Column) -> DataFrame:
    """Reduce each document to its period end, share count and ``statements``, a map to arrays of (tag, amount).

    Extracts are much smaller than documents, so they are built before any join. ``statements`` is null for a malformed
    document.
    """
    amounts = F.transform_values(
        xbrl.statement_facts("document"),
        lambda _, statement: xbrl.select_amounts(statement, F.col("period_end_date")),
    )
    return parsed.select(
        "filing_url",
        "period_end_date",
        xbrl.share_count("document")["shares_outstanding"].alias("shares_outstanding"),
        F.when(F.isnotnull("document"), amounts).alias("statements"),
        *extra_columns,
    )


def build_filing_statements(filings: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return three rows, one per statement with its ``amounts``, for each filing whose URL has a valid document."""
    joined = salted_lookup(filings, extracts, ["filing_url"], "inner", FILING_KEY)
    # explode_outer stops the optimizer from pushing a filter below the join, which would re-evaluate the statements.
    exploded = joined.select(
        "*", F.explode_outer("statements").alias("statement_name", "amounts")
    )
    return exploded.filter("statement_name IS NOT NULL").drop("statements")


def explode_statement_values(statements: DataFrame) -> DataFrame:
    """Return one row per filing, statement and tag."""
    return statements.selectExpr(
        *FILING_KEY, "statement_name", "inline(amounts)", "period_end_date"
    )


def find_restatements(filings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Find figures whose first and last reported values differ for the same company and period."""
    sort_key = F.struct("filed_date", "accession_number", "ticker")
    # When filings share a document, only the earliest and the latest can affect the result.
    filing_bounds = materialize(
        filings.withColumn("cik", normalize_cik("cik"))
        .dropna(subset=["cik", "filed_date"])
        .groupBy("filing_url", "cik")
        .agg(F.min(sort_key).alias("earliest"), F.max(sort_key).alias("latest"))
    )
    facts = (
        explode_facts(parsed)
        .filter("is_whole_company")
        .withColumn("end_date", F.coalesce("end_date", "instant_date"))
    )
    return (
        salted_lookup(
            filing_bounds,
            facts.dropna(subset=["amount", "end_date"]),
            ["filing_url"],
            "inner",
            ["cik"],
        )
        .groupBy("cik", "statement_name", "tag", "start_date", "end_date")
        .agg(
            F.expr("min(struct(earliest AS filing, fact_no, amount)) AS first_report"),
            F.expr("max(struct(latest AS filing, -fact_no, amount)) AS last_report"),
        )
        .filter("first_report.amount != last_report.amount")
        .selectExpr(
            "cik",
            "statement_name",
            "tag",
            "start_date",
            "end_date",
            "first_report.filing.accession_number AS first_accession",
            "first_report.amount AS first_amount",
            "last_report.filing.accession_number AS last_accession",
            "last_report.amount AS last_amount",
        )
    )


def _is_unsegmented(segment: Column) -> Column:
    return xbrl.is_absent(segment) | (xbrl.list_size(segment) == 0)


def _all_tags() -> Column:
    """Flatten the tags of a document's three statements into one array."""
    return F.flatten(F.array_compact(F.map_values(xbrl.statement_tags("document"))))
