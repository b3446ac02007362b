"""Data marts for downstream consumers: the prediction model, the question-answering bot and analysts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.operators.joins import lookup
from filinglake.plans import news, prices, statements, stored_ratios, texts
from filinglake.schemas import FILING_KEY, RATIOS
from filinglake.session import materialize

SNAPSHOT_RATIOS = ("roe", "debt_to_equity", "revenue_growth")

# Key for the period-end price in a ratio request.
PRICE_ENTRY = "price_adj_close"


def build_report_features(
    reports: DataFrame, ratios: DataFrame, price_data: DataFrame, articles: DataFrame
) -> DataFrame:
    """Build one feature row per report with a filed_date: its ratios, news volume and forward return."""
    report_columns = [*FILING_KEY, "filed_date", "form_type", "sector"]
    with_news = news.with_window_totals(
        reports.select(*report_columns), news.compute_daily_totals(articles)
    ).select(*report_columns, "article_count")
    features = prices.with_forward_return(with_news, price_data).join(
        stored_ratios.get_latest_records(ratios), FILING_KEY, "left"
    )
    return features.select(*report_columns, *RATIOS, "article_count", "forward_return")


def build_ticker_snapshot(
    reports: DataFrame,
    ratios: DataFrame,
    price_data: DataFrame,
    analysis_files: DataFrame,
) -> DataFrame:
    """Build one row per ticker with its latest report and latest available ratios, analysis and closing price."""
    latest_ratios = stored_ratios.get_latest_records(ratios).select(
        *FILING_KEY, F.struct(*SNAPSHOT_RATIOS).alias("ratios")
    )
    joined = reports.join(latest_ratios, FILING_KEY, "left").join(
        analysis_files.select(*FILING_KEY, "object_path"), FILING_KEY, "left"
    )

    def get_latest(*value_columns: str, required_column: str = "ticker") -> Column:
        return F.max(
            F.when(
                F.isnotnull(required_column),
                F.struct(
                    "report_end_date", "filed_date", "accession_number", *value_columns
                ),
            )
        )

    companies = joined.groupBy("ticker").agg(
        F.count("*").alias("report_count"),
        get_latest("company_name", "sector").alias("report"),
        get_latest("ratios", required_column="ratios").alias("rated"),
        get_latest("object_path", required_column="object_path").alias("analysed"),
    )
    return companies.join(
        prices.get_latest_closes(price_data), "ticker", "left"
    ).selectExpr(
        "ticker",
        "report_count",
        *(
            f"report.{name}"
            for name in (
                "accession_number",
                "report_end_date",
                "company_name",
                "sector",
            )
        ),
        "rated.accession_number AS ratio_accession",
        "rated.ratios.*",
        "analysed.object_path AS analysis_path",
        "price_date",
        "adj_close",
    )


def compute_outlook_hit_rate(
    filings: DataFrame, analyses: DataFrame, price_data: DataFrame
) -> DataFrame:
    """Compute the hit rate and 90-day forward return statistics per sector and stated outlook."""
    outlooks = texts.extract_verdicts(
        analyses, "Outlook", texts.OUTLOOKS
    ).withColumnRenamed("verdict", "outlook")
    predictions = filings.join(outlooks, FILING_KEY).select(
        "ticker", "filed_date", "sector", "outlook"
    )
    outcomes = prices.with_forward_return(predictions, price_data).dropna(
        subset="went_up"
    )
    counts = outcomes.groupBy("sector", "outlook").agg(
        F.count("*").alias("filing_count"),
        F.count_if("went_up").alias("up_count"),
        F.expr("count_if(price_after_90 < price_at_filing) AS down_count"),
        F.avg("forward_return").alias("mean_return"),
    )
    return counts.selectExpr(
        "*",
        "CASE outlook WHEN 'Bull' THEN up_count WHEN 'Bear' THEN down_count END / filing_count AS hit_rate",
    )


def build_ratio_requests(
    linked_filings: DataFrame, statement_files: DataFrame, price_data: DataFrame
) -> DataFrame:
    """Build current and prior value arrays and the request text for each linked filing with a readable statement."""
    merged_records = materialize(statements.build_merged_records(statement_files))
    prior_records = merged_records.selectExpr(
        "ticker", "accession_number AS prior_accession", "entries AS prior_entries"
    )
    with_price = prices.with_prices(
        linked_filings, price_data, {"price": F.col("report_end_date")}
    )
    request_data = lookup(
        with_price.join(merged_records, FILING_KEY),
        prior_records,
        ["ticker", "prior_accession"],
    ).selectExpr(
        *FILING_KEY,
        "report_end_date",
        f"""sort_array(concat(
            filter(entries, entry -> entry.column_name != '{PRICE_ENTRY}'),
            if(price IS NULL, array(), array(struct('{PRICE_ENTRY}' AS column_name, price AS amount)))
        )) AS current_data""",
        "sort_array(coalesce(prior_entries, array())) AS prior_data",
    )
    request_text = F.format_string(
        f"Compute {', '.join(RATIOS[:-1])} for %s, period ending %s. Give null where an input is missing.\n"
        "Current period: %s\nPrior period: %s",
        "ticker",
        F.col("report_end_date").cast("string"),
        *(
            F.to_json(F.map_from_entries(name))
            for name in ("current_data", "prior_data")
        ),
    )
    return request_data.select(
        *FILING_KEY, "current_data", "prior_data", request_text.alias("request_text")
    )
