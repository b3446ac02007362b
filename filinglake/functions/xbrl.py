"""Parse XBRL JSON documents (statement -> tag -> facts), using VARIANT because no level has a fixed schema.

All facts for a tag are in one document, so fact selection uses array functions within a row and needs no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglake.functions.numbers import number
from filinglake.functions.text import column
from filinglake.functions.times import parse_date

# JSON key for each statement in a document.
STATEMENT_KEYS = {
    "income_statement": "StatementsOfIncome",
    "balance_sheet": "BalanceSheets",
    "cash_flow": "StatementsOfCashFlows",
}

# JSON paths that may contain the share count, in priority order.
SHARE_COUNT_PATHS = {
    "cover_page": "CoverPage.EntityCommonStockSharesOutstanding",
    "entity_information": "DocumentAndEntityInformation.EntityCommonStockSharesOutstanding",
    "top_level": "CommonStockSharesOutstanding",
}

# Disable the parser's string and number length limits. A depth limit is still needed because the parser is recursive.
MAX_DEPTH = 2500
_PARSER_OPTIONS = {
    "maxStringLen": 2**31 - 1,
    "maxNumLen": 2**31 - 1,
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
}

_FACT_TYPE = """struct<
    value: string,
    unitRef: string,
    period: struct<startDate: string, endDate: string, instant: string>,
    segment: variant
>"""


def parse_document(text: Column | str, max_depth: int = MAX_DEPTH) -> Column:
    """Parse text into the variant this module expects, or return null unless it is exactly one complete JSON object.

    The parser ignores anything after the first value. To detect trailing content, the text is wrapped in an array with
    its length as a sentinel, which must parse as the second element. An object that exceeds the depth limit or the
    variant size limit is also null; ``documents.with_failure_reason`` distinguishes these cases from malformed JSON.
    """
    text = column(text)
    size = F.octet_length(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), size.cast("string"), F.lit("]"))
    parsed = F.from_json(
        wrapped, "variant", _PARSER_OPTIONS | {"maxNestingDepth": max_depth}
    )
    validated = F.filter(
        F.array(parsed), lambda pair: F.try_variant_get(pair, "$[1]", "int") == size
    )
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.get(validated, 0))


def get_cover_field(document: Column | str, field: str) -> Column:
    """Return a cover page field as a string."""
    return _get_at_path(document, f"CoverPage.{field}", "string")


def period_end(document: Column | str) -> Column:
    """Return the end date of the document's reporting period, or null."""
    return parse_date(get_cover_field(document, "DocumentPeriodEndDate"))


def statement_tags(document: Column | str) -> Column:
    """Return a map from statement name to an array of its tags. Missing statements map to null."""
    # Only the keys are needed. Reading the values as a type that facts never have avoids converting them.
    return F.transform_values(
        _extract_statements(document, "boolean"), lambda _, tags: F.map_keys(tags)
    )


def statement_facts(document: Column | str) -> Column:
    """Return a nested map of statement name -> tag -> facts. Missing statements map to null.

    Facts keep their source order. A single fact is wrapped in an array; elements that are not objects become null.
    """

    def coalesce_facts(_, fact_arrays: Column, single_facts: Column) -> Column:
        return F.map_zip_with(
            fact_arrays,
            single_facts,
            lambda _, facts, fact: F.coalesce(facts, F.array(fact)),
        )

    return F.map_zip_with(
        _extract_statements(document, f"array<{_FACT_TYPE}>"),
        _extract_statements(document, _FACT_TYPE),
        coalesce_facts,
    )


def is_absent(value: Column) -> Column:
    """Check whether a variant is SQL null or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def list_size(value: Column) -> Column:
    """Return the length of a variant array, or null if the variant is not an array."""
    return F.array_size(value.try_cast("array<string>"))


def segment_count(segment: Column) -> Column:
    """Count segments: 1 for an object, the length for an array, otherwise 0."""
    is_object = segment.try_cast("struct<dimension: string>").isNotNull()
    return F.coalesce(list_size(segment), is_object.cast("int"))


def select_fact(facts: Column, period_end_date: Column) -> Column:
    """Return a tag's top-ranked fact as a struct of its ``value``, ``fact_no`` and sort keys.

    Among facts with a value, prefer the first that ends on the document's period end date, even if it is segmented.
    Otherwise, rank unsegmented facts first, then by latest end date, then by source order. Null if no fact has a value.
    """

    def build_candidate(fact: Column, position: Column) -> Column:
        end_date = parse_date(fact["period"]["endDate"])
        is_other_period = ~F.coalesce(end_date == period_end_date, F.lit(False))
        is_segmented = F.try_variant_get(
            fact["segment"], "$.dimension", "string"
        ).isNotNull()
        candidate = F.struct(
            is_other_period.alias("other_period"),
            (is_other_period & is_segmented).alias("segmented"),
            F.coalesce(-F.unix_date(end_date), F.lit(2**31 - 1)).alias("age"),
            position.alias("fact_no"),
            fact["value"].alias("value"),
        )
        return F.when(fact["value"].isNotNull(), candidate)

    return F.array_min(F.transform(facts, build_candidate))


def select_amounts(statement: Column, period_end_date: Column) -> Column:
    """Convert a statement to an array of (tag, amount), with one entry per tag that has a non-null fact value."""
    selected_values = F.transform_values(
        statement, lambda _, facts: select_fact(facts, period_end_date)["value"]
    )
    non_null_entries = F.map_entries(
        F.map_filter(selected_values, lambda _, value: value.isNotNull())
    )
    amounts = F.transform(
        non_null_entries,
        lambda entry: F.struct(
            entry["key"].alias("tag"), number(entry["value"]).alias("amount")
        ),
    )
    return F.coalesce(amounts, F.array())


def share_count(document: Column | str) -> Column:
    """The first place that states a share count, as a struct of ``shares_outstanding`` and ``found_in``.

    An object with a value, a non-empty string or a number other than zero decides, even if it is unreadable.
    """

    def parse_candidate(candidate: Column) -> Column:
        value = candidate["value"]
        fields = value.try_cast("map<string, string>")
        is_scalar = F.to_json(value).rlike(r'^(?:"[^"]|-?[0.]*[1-9])')
        text = F.when(is_scalar, value.try_cast("string")).otherwise(fields["value"])
        result = F.struct(
            number(text).alias("shares_outstanding"),
            candidate["name"].alias("found_in"),
        )
        return F.when(is_scalar | F.array_contains(F.map_keys(fields), "value"), result)

    candidates = [
        F.struct(
            F.lit(name).alias("name"),
            _get_at_path(document, path, "variant").alias("value"),
        )
        for name, path in SHARE_COUNT_PATHS.items()
    ]
    return F.get(
        F.filter(
            F.transform(F.array(*candidates), parse_candidate),
            lambda result: result.isNotNull(),
        ),
        0,
    )


def _get_at_path(document: Column | str, path: str, data_type: str) -> Column:
    """Return the value at a path cast to ``data_type``. Any part that cannot be cast is null."""
    return F.try_variant_get(document, f"$[0].{path}", data_type)


def _extract_statements(document: Column | str, value_type: str) -> Column:
    """Extract each statement as a map from tag to ``value_type``. If a statement is an array, use its first object."""
    map_type = f"map<string, {value_type}>"
    statements = [
        F.coalesce(
            _get_at_path(document, key, map_type),
            F.get(
                F.array_compact(_get_at_path(document, key, f"array<{map_type}>")), 0
            ),
        )
        for key in STATEMENT_KEYS.values()
    ]
    return F.map_from_arrays(F.lit(list(STATEMENT_KEYS)), F.array(*statements))
