"""Map company-specific statement tags to the standard figures used to compute ratios.

A substitute tag appears almost exclusively in statements that lack the figure's standard tag, whereas a tag with a
different meaning co-occurs with it. A tag is matched when this usage evidence is strong enough. A matching name lowers
the threshold, but is never sufficient on its own.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.functions import xbrl
from filinglake.functions.text import snake_case
from filinglake.operators.joins import join_dimension
from filinglake.operators.rows import all_matches, first_match, union_all
from filinglake.plans.statements import FIGURES, IDENTIFIER_COLUMNS
from filinglake.schemas import FILING_KEY
from filinglake.session import materialize

# Maps each figure to the statements it is expected in and a regex for candidate column names.
CONCEPTS = {
    "revenue": (["income_statement"], "^(?!cost).*(revenue|sales|turnover)"),
    "cost": (["income_statement"], "costs?of(revenue|goods|sales|services)"),
    "operating_income": (
        ["income_statement"],
        "operating(income|profit|loss|result)|(income|loss)fromoperations",
    ),
    "net_income": (
        ["income_statement", "cash_flow"],
        "net(income|profit|earnings|loss)|profitloss",
    ),
    "liabilities": (["balance_sheet"], "^(total)?liabilities(total)?$"),
    "equity": (["balance_sheet"], "equity|(partners|members)capital|netassets"),
    "current_assets": (["balance_sheet"], "assetscurrent|(?<!non)currentassets"),
    "current_liabilities": (
        ["balance_sheet"],
        "liabilitiescurrent|(?<!non)currentliabilities",
    ),
    "inventory": (["balance_sheet"], "inventor(y|ies)"),
    "shares": (["balance_sheet"], "sharesoutstanding"),
    "operating_cash": (["cash_flow"], "cash.*operat(ing|ions)"),
    "capex": (
        ["cash_flow"],
        "paymentstoacquire(property|productive|machinery)|capitalexpenditure",
    ),
}

# Missing liabilities fall back to short-term plus long-term debt. Each component is taken from the first of its
# columns with a non-null amount.
DEBT_PARTS = (
    ("debtcurrent", "shorttermdebt", "shorttermborrowings"),
    ("longtermdebtnoncurrent", "longtermdebt"),
)

# Minimum excess of a tag's substitution rate over the base rate, as a fraction of (1 - base rate). Applies to the
# observed rate if the name matches, and to its 99% lower confidence bound otherwise.
MIN_EXCESS_WITH_NAME = 0.5
MIN_EXCESS_WITHOUT_NAME = 0.8

_Z_SCORE = 2.576


def match_tags(parsed_documents: DataFrame, statement_files: DataFrame) -> DataFrame:
    """Return the matched ``figure``, if any, and the match statistics for each statement and column name.

    ``matched_by`` is standard, name_and_usage or usage. ``confidence`` is a lower bound on the fraction of the tag's
    statements that lack the figure's standard tag.
    """
    usage = materialize(_compute_column_usage(parsed_documents, statement_files))
    # Safe to broadcast: at most three rows, one per statement type.
    base_rates = usage.filter("column_name IS NULL").selectExpr(
        "statement_name",
        "transform(lacking, count -> count / statement_count) AS base_rates",
    )
    candidates = [
        _build_candidate(index, figure) for index, figure in enumerate(FIGURES)
    ]
    return (
        usage.dropna(subset="column_name")
        .join(F.broadcast(base_rates), "statement_name")
        .withColumn(
            "best", F.array_max(F.transform(F.array(*candidates), _score_candidate))
        )
        .select(
            "statement_name",
            "column_name",
            "best.figure",
            "best.matched_by",
            "statement_count",
            "best.stand_in_count",
            "best.confidence",
        )
    )


def resolve_figures(values: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each filing's twelve figures, falling back to a matched tag when no statement has the standard one.

    ``stand_ins`` lists the figures that used a fallback. The result is a drop-in replacement for the standard figures.
    """
    join_keys = ["statement_name", "column_name"]
    mapping = matches.dropna(subset="figure").select(
        *join_keys, "figure", "matched_by", "confidence"
    )
    mapped = join_dimension(
        values, mapping, join_keys, "left", spread_by="accession_number"
    )
    mapped = mapped.withColumn("figure", F.expr("if(amount IS NULL, NULL, figure)"))
    sort_key = "struct(confidence, merge_order, column_name, amount)"
    # The collect_set results are bounded: at most twelve figures and three statements.
    standard_figures = F.expr("collect_set(if(matched_by = 'standard', figure, NULL))")
    figures = {
        name: F.expr(f"max(if(figure = '{name}', {sort_key}, NULL)).amount")
        for name in FIGURES
    }
    short_term_debt, long_term_debt = (
        F.min_by(
            "amount",
            F.when(
                F.isnotnull("amount"),
                F.nullifzero(F.array_position(names, F.col("column_name"))),
            ),
        )
        for names in (F.lit(list(part)) for part in DEBT_PARTS)
    )
    figures["liabilities"] = F.coalesce(
        figures["liabilities"], short_term_debt + long_term_debt
    )
    non_null_figures = all_matches(
        {name: amount.isNotNull() for name, amount in figures.items()}
    )
    return mapped.groupBy(*FILING_KEY).agg(
        F.expr("int(size(collect_set(statement_name))) AS statement_count"),
        *(amount.alias(name) for name, amount in figures.items()),
        F.sort_array(F.array_except(non_null_figures, standard_figures)).alias(
            "stand_ins"
        ),
    )


def _compute_column_usage(
    parsed_documents: DataFrame, statement_files: DataFrame
) -> DataFrame:
    """Count, per statement type, the statements containing each column and how many of those lack each figure.

    The row with a null column name holds the totals across all statements of that type.
    """
    tagged = parsed_documents.select(
        F.explode(xbrl.statement_tags("document")).alias("statement_name", "tags")
    )
    has_tag = F.size(F.array_remove("names", FIGURES["shares"])) > 0
    # Documents report the share count outside the statements, so append it to each header.
    document_headers = tagged.withColumn(
        "header", F.array_append(F.transform("tags", snake_case), FIGURES["shares"])
    )
    headers = union_all(
        df.select("statement_name", "header")
        for df in (document_headers, statement_files)
    )
    value_columns = F.array_except(
        F.array_compact("header"), F.lit(list(IDENTIFIER_COLUMNS))
    )
    missing_flags = F.transform(
        F.lit(list(FIGURES.values())), lambda name: ~F.array_contains("names", name)
    )
    return (
        headers.select(
            "statement_name", F.explode(F.array(value_columns)).alias("names")
        )
        .filter(has_tag)
        .withColumn("lacks", missing_flags)
        .selectExpr(
            "statement_name",
            "lacks",
            "explode(array_append(names, string(NULL))) AS column_name",
        )
        .groupBy("statement_name", "column_name")
        .agg(
            F.count("*").alias("statement_count"),
            F.expr(
                f"array({', '.join(f'count_if(lacks[{i}])' for i in range(len(FIGURES)))}) AS lacking"
            ),
        )
    )


def _build_candidate(index: int, figure: str) -> Column:
    expected_statements, pattern = CONCEPTS[figure]
    return F.expr(f"""struct(
            '{figure}' AS figure,
            column_name = '{FIGURES[figure]}' AS is_standard,
            statement_name IN ({", ".join(map(repr, expected_statements))}) AS is_at_home,
            column_name RLIKE '{pattern}' AS name_fits,
            lacking[{index}] AS stand_in_count,
            base_rates[{index}] AS base_rate
        )""")


def _score_candidate(candidate: Column) -> Column:
    """Return a match struct that sorts by confidence, or null if the candidate meets no match rule."""
    total = F.col("statement_count")
    rate = candidate["stand_in_count"] / total
    z2_over_n = _Z_SCORE**2 / total
    wilson_bound = (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
    is_eligible = candidate["is_at_home"] & ~F.col("column_name").isin(
        *FIGURES.values()
    )
    base_rate = candidate["base_rate"]
    # Guard against small samples: one or two occurrences are not significant if the standard tag is often missing.
    is_name_match = (
        is_eligible
        & candidate["name_fits"]
        & (wilson_bound >= F.least(base_rate, F.lit(MIN_EXCESS_WITH_NAME)))
    )
    match_rules = {
        "standard": candidate["is_standard"],
        "name_and_usage": is_name_match
        & (rate - base_rate >= MIN_EXCESS_WITH_NAME * (1 - base_rate)),
        "usage": is_eligible
        & (wilson_bound - base_rate >= MIN_EXCESS_WITHOUT_NAME * (1 - base_rate)),
    }
    matched_by = first_match(match_rules)
    scored_match = F.struct(
        F.when(candidate["is_standard"], 1.0)
        .otherwise(wilson_bound)
        .alias("confidence"),
        matched_by.alias("matched_by"),
        candidate["figure"].alias("figure"),
        candidate["stand_in_count"].alias("stand_in_count"),
    )
    return F.when(matched_by.isNotNull(), scored_match)
