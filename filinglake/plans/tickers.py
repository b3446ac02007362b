"""Ticker profiles: resolve SIC codes from three sources and map them to sectors and industries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions.text import null_if_empty, sic_code
from filinglake.schemas import FILING_KEY

PROFILE_COLUMNS = ("cik", "sic", "exchange_name", "sector", "industry")

_MAX_SIC_CODE = 9999


def classify(df: DataFrame, rules: DataFrame, sic_col: str) -> DataFrame:
    """Add two (sector, industry) structs: ``first_rule`` by rule order and ``narrowest_rule`` by SIC range width.

    Ranges are exploded into individual codes, which turns a range join into an equi-join. Codes have four digits, so
    the broadcast side has at most 10,000 rows regardless of the number of rules.
    """
    low = F.greatest("sic_lo", F.lit(0))
    high = F.least(F.col("sic_hi").cast("bigint") - 1, F.lit(_MAX_SIC_CODE))
    rules_by_code = (
        rules.filter(low <= high)
        .withColumn("number", F.explode(F.sequence(low, high)))
        .groupBy(F.format_string("%04d", "number").alias(sic_col))
        .agg(
            F.expr("min_by(struct(sector, industry), rule_no) AS first_rule"),
            F.expr(
                "min_by(struct(sector, industry), struct(bigint(sic_hi) - sic_lo, rule_no)) AS narrowest_rule"
            ),
        )
    )
    return df.join(F.broadcast(rules_by_code), sic_col, "left")


def get_bulk_sic_codes(sic_map: DataFrame) -> DataFrame:
    """Return each ticker's last bulk map entry with a non-empty sic, and the SIC code parsed from it, if any."""
    return (
        sic_map.filter("ticker != '' AND sic != ''")
        .groupBy(F.upper("ticker").alias("ticker"))
        .agg(
            F.max_by("sic", "entry_id").alias("raw_sic"),
            F.count("*").alias("entry_count"),
        )
        .select(
            "ticker", "raw_sic", sic_code("raw_sic").alias("sic_code"), "entry_count"
        )
    )


def get_first_listings(lookups: DataFrame) -> DataFrame:
    """Return the first listing from each per-ticker lookup."""
    listing = F.get("listings", 0)
    return lookups.select(
        "ticker",
        null_if_empty(listing["cik"]).alias("cik"),
        null_if_empty(listing["exchange_name"]).alias("exchange_name"),
        sic_code(listing["sic"]).alias("sic_code"),
    )


def classify_listings(lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each looked-up ticker by both the first matching rule and the most specific one."""
    return classify(get_first_listings(lookups), rules, "sic_code").selectExpr(
        "ticker",
        "cik",
        "exchange_name",
        "sic_code",
        "first_rule.*",
        "narrowest_rule.sector AS specific_sector",
        "narrowest_rule.industry AS specific_industry",
    )


def normalize_cached_profiles(cache: DataFrame) -> DataFrame:
    """Replace empty strings with null in the cached profile columns."""
    return cache.select(
        "ticker", *(null_if_empty(name).alias(name) for name in PROFILE_COLUMNS)
    )


def build_new_profiles(
    wanted: DataFrame,
    cache: DataFrame,
    sic_map: DataFrame,
    lookups: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Build profiles for the tickers in ``wanted`` with no cached SIC code, recording the source in ``origin``.

    Uncached tickers use the bulk map if it has a code for them; all others fall back to the per-ticker lookup.
    """
    tickers = (
        wanted.select(F.upper(null_if_empty("ticker")).alias("ticker"))
        .dropna()
        .distinct()
    )
    sources = (
        tickers.join(
            cache.selectExpr("ticker", "coalesce(sic, '') AS cached_sic"),
            "ticker",
            "left",
        )
        .filter("cached_sic IS NULL OR cached_sic = ''")
        .join(
            get_bulk_sic_codes(sic_map).selectExpr("ticker", "sic_code AS bulk_code"),
            "ticker",
            "left",
        )
        .join(get_first_listings(lookups), "ticker", "left")
        .withColumn("from_bulk", F.expr("cached_sic IS NULL AND bulk_code IS NOT NULL"))
    )
    profiles = sources.selectExpr(
        "ticker",
        "if(from_bulk, NULL, cik) AS cik",
        "if(from_bulk, bulk_code, sic_code) AS sic",
        "if(from_bulk, NULL, exchange_name) AS exchange_name",
        "if(from_bulk, 'bulk', 'lookup') AS origin",
    )
    return classify(profiles, rules, "sic").select(
        "ticker", "cik", "sic", "exchange_name", "first_rule.*", "origin"
    )


def merged_cache(cache: DataFrame, new_profiles: DataFrame) -> DataFrame:
    """Return the cache with ``new_profiles`` upserted by ticker, including each row's ``origin``."""
    unchanged = normalize_cached_profiles(cache).join(
        new_profiles, "ticker", "left_anti"
    )
    return unchanged.withColumn("origin", F.lit("cache")).unionByName(new_profiles)


def find_reclassified_filings(filings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find filings whose sector or industry differs from the most specific rule for their SIC code."""
    return (
        classify(filings.withColumn("sic_code", sic_code("sic")), rules, "sic_code")
        .filter("narrowest_rule != struct(sector, industry)")
        .selectExpr(
            *FILING_KEY,
            "sic_code",
            "sector AS old_sector",
            "industry AS old_industry",
            "narrowest_rule.*"
        )
    )
