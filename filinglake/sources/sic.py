"""Default SIC industry classification rules, used when a lake does not provide its own."""

from pyspark.sql import DataFrame, SparkSession

from filinglake.schemas import INPUTS

# SIC divisions as (inclusive start code, exclusive end code, sector, industry).
DIVISIONS = (
    (100, 1000, "Basic Materials", "Agriculture"),
    (1000, 1500, "Basic Materials", "Mining"),
    (1500, 1800, "Industrials", "Construction"),
    (2000, 4000, "Industrials", "Manufacturing"),
    (4000, 5000, "Industrials", "Transportation & Utilities"),
    (5000, 5200, "Consumer Cyclical", "Wholesale Trade"),
    (5200, 6000, "Consumer Cyclical", "Retail"),
    (6000, 6800, "Financial Services", "Finance & Insurance"),
    (7000, 9000, "Consumer Defensive", "Services"),
    (9000, 10000, "Industrials", "Public Administration"),
)

# Single SIC codes as (code, sector, industry). They rank after the divisions.
SINGLE_CODES = (
    (1311, "Basic Materials", "Oil & Gas Extraction"),
    (2821, "Basic Materials", "Plastic Materials & Synthetics"),
    (2834, "Healthcare", "Pharmaceutical Preparations"),
    (3550, "Industrials", "Special Industry Machinery"),
    (3560, "Industrials", "General Industrial Machinery"),
    (3571, "Technology", "Electronic Computers"),
    (3572, "Technology", "Computer Storage Devices"),
    (3714, "Industrials", "Motor Vehicle Parts"),
    (4899, "Industrials", "Communications Services"),
    (6411, "Financial Services", "Insurance Agents & Brokers"),
    (7372, "Technology", "Prepackaged Software"),
    (6770, "Financial Services", "Blank Checks"),
    (6221, "Financial Services", "Commodity Contracts Dealing"),
    (2860, "Industrials", "Industrial Organic Chemicals"),
    (3823, "Industrials", "Instruments for Measurement"),
)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Return the divisions and single codes as a DataFrame with the ``sic_ranges`` schema."""
    rules = [*DIVISIONS, *((code, code + 1, *labels) for code, *labels in SINGLE_CODES)]
    return spark.createDataFrame(
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)],
        INPUTS["sic_ranges"].ddl,
    )
