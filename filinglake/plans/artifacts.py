"""Map objects in the bucket listing to filings and identify orphaned files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.functions import paths, pdf
from filinglake.functions.paths import FILE_KINDS, Layout
from filinglake.functions.text import normalize_accession, is_ascii
from filinglake.operators.joins import flag_present, join_dimension, lookup, anti_join
from filinglake.operators.rows import (
    all_matches,
    with_columns_evaluated_once,
    first_match,
    union_all,
)
from filinglake.plans.filings import get_accessions
from filinglake.schemas import FILING_KEY, STATEMENTS, URI_COLUMNS
from filinglake.session import materialize


def classify_objects(
    objects: DataFrame, layout: Layout, kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """Add each object's ticker, accession and ``kind`` (null unless it follows the naming convention of a given kind)."""
    kind = first_match({kind: layout.is_well_named(kind) for kind in kinds})
    return with_columns_evaluated_once(
        objects, kind=kind, **paths.parse_filing_key("object_path")
    )


def filter_by_naming_convention(
    objects: DataFrame, layout: Layout, *kinds: str
) -> DataFrame:
    """Return correctly named files of the given kinds (all by default), with ``kind``, ticker and accession."""
    return classify_objects(objects, layout, kinds or FILE_KINDS).filter(
        "kind IS NOT NULL"
    )


def filter_by_folder_and_suffix(
    objects: DataFrame, layout: Layout, kind: str
) -> DataFrame:
    """Return objects at any depth under the folder for ``kind`` that have its suffix (case-insensitive)."""
    return objects.filter(
        F.col("object_path").startswith(layout.folder(kind)) & paths.has_suffix(kind)
    )


def parse_object_paths(listing: DataFrame) -> DataFrame:
    """Parse every object path into its components, whether or not it follows the naming convention."""
    return listing.withColumn("stem", paths.stem("object_path")).select(
        "object_path",
        F.regexp_extract("object_path", "^[^/]*/", 0).alias("folder"),
        paths.file_name("object_path").alias("file_name"),
        "stem",
        paths.file_extension("object_path").alias("suffix"),
        F.upper(paths.before_first_underscore("stem")).alias("ticker"),
        paths.after_first_underscore("stem").alias("accession_after_first"),
        paths.after_last_underscore("stem").alias("accession_after_last"),
        "size_bytes",
    )


def get_arrival_times(
    listing: DataFrame, layout: Layout, kinds: Sequence[str] = FILE_KINDS
) -> DataFrame:
    """For each filing with any file, pivot modification times into one KIND_at column per kind (null if missing)."""
    agg_exprs = [
        F.expr(f"max(if(kind = '{kind}', modified_at, NULL)) AS {kind}_at")
        for kind in kinds
    ]
    return (
        filter_by_naming_convention(listing, layout, *kinds)
        .groupBy(*FILING_KEY)
        .agg(*agg_exprs)
    )


def compute_readiness(listing: DataFrame, layout: Layout) -> DataFrame:
    """Return each filing's missing file kinds and the times its statements and all six files became available."""

    def get_ready_time(kinds: Sequence[str]):
        arrival_times = F.array(*(f"{kind}_at" for kind in kinds))
        return F.when(F.forall(arrival_times, F.isnotnull), F.array_max(arrival_times))

    return get_arrival_times(listing, layout).select(
        *FILING_KEY,
        all_matches({kind: F.isnull(f"{kind}_at") for kind in FILE_KINDS}).alias(
            "missing_kinds"
        ),
        F.least(*(f"{kind}_at" for kind in FILE_KINDS)).alias("first_file_at"),
        get_ready_time(STATEMENTS).alias("statements_ready_at"),
        get_ready_time(FILE_KINDS).alias("ready_at"),
    )


def compute_coverage(
    filings: DataFrame, listing: DataFrame, ratios: DataFrame, layout: Layout
) -> DataFrame:
    """Flag which files each filing has and whether it has ratios."""
    with_files = filings.join(get_arrival_times(listing, layout), FILING_KEY, "left")
    statement_count = sum(F.isnotnull(f"{name}_at").cast("int") for name in STATEMENTS)
    return flag_present(
        with_files, get_accessions(ratios), ["accession_number"], "has_ratios"
    ).select(
        *FILING_KEY,
        "form_type",
        *(
            F.isnotnull(f"{kind}_at").alias(f"has_{kind}")
            for kind in (*STATEMENTS, "pdf", "analysis", "headline")
        ),
        "has_ratios",
        first_match(
            {"complete": statement_count == 3, "partial": statement_count > 0}, "none"
        ).alias("extraction_state"),
    )


def find_orphans(listing: DataFrame, metadata: DataFrame, layout: Layout) -> DataFrame:
    """Return objects that match no stored filing, with the reason for each."""
    objects = classify_objects(listing, layout)
    stored_keys = metadata.select(
        "ticker", normalize_accession("accession_number").alias("accession_number")
    )
    unmatched = anti_join(objects.filter("kind IS NOT NULL"), stored_keys, FILING_KEY)
    orphan_dfs = [
        objects.filter("kind IS NULL").withColumn("reason", F.lit("misnamed")),
        flag_present(
            unmatched, stored_keys, ["accession_number"], "is_known"
        ).withColumn(
            "reason", F.expr("if(is_known, 'wrong_ticker', 'unknown_accession')")
        ),
    ]
    return union_all(orphan_dfs).select(
        "object_path", "reason", "size_bytes", "modified_at"
    )


def validate_pdfs(objects: DataFrame, layout: Layout) -> DataFrame:
    """Return each stored PDF's validation result, SHA-256 hash and copy count. Hashes are shuffled, not payloads."""
    error_conditions = {
        "too_small": F.col("size_bytes") < pdf.MIN_PDF_BYTES,
        "not_pdf": ~pdf.has_header("payload"),
        "truncated": ~pdf.has_trailer("payload"),
    }
    validated = materialize(
        filter_by_folder_and_suffix(objects, layout, "pdf").select(
            "object_path",
            "size_bytes",
            first_match(error_conditions, "ok").alias("verdict"),
            F.sha2("payload", 256).alias("sha256"),
        )
    )
    duplicate_hashes = validated.groupBy("sha256").count().filter("count > 1")
    with_counts = join_dimension(
        validated, duplicate_hashes, ["sha256"], "left", spread_by="object_path"
    )
    return with_counts.selectExpr(
        *validated.columns, "coalesce(count, 1) AS copy_count"
    )


def derive_stored_uris(listing: DataFrame, layout: Layout) -> DataFrame:
    """Derive the three statement URIs (null if missing) for each filing with an ASCII key and any statement file."""
    uris = [
        F.when(F.isnotnull(f"{name}_at"), layout.uri(name)).alias(f"{name}_uri")
        for name in STATEMENTS
    ]
    return (
        get_arrival_times(listing, layout, STATEMENTS)
        .filter(is_ascii(*FILING_KEY))
        .select(*FILING_KEY, *uris)
    )


def build_complete_uris(filings: DataFrame, layout: Layout) -> DataFrame:
    """Build statement URIs for filings known to have all three statement files."""
    return filings.select(
        *FILING_KEY, *(layout.uri(name).alias(f"{name}_uri") for name in STATEMENTS)
    )


def find_uri_changes(metadata: DataFrame, uris: DataFrame) -> DataFrame:
    """Return URI updates that differ from the stored values, with the number of affected rows."""
    stored_uris = metadata.groupBy(
        "ticker",
        normalize_accession("accession_number").alias("accession_number"),
        F.struct(*URI_COLUMNS).alias("stored"),
    ).count()
    changed = lookup(stored_uris, uris, FILING_KEY, "inner").filter(
        F.col("stored") != F.struct(*URI_COLUMNS)
    )
    return changed.groupBy(*FILING_KEY, *URI_COLUMNS).agg(
        F.sum("count").alias("rows_changed")
    )
