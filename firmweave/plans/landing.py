"""Landing zone jobs for raw CSV deliveries, which may be malformed, ragged or duplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmweave.functions.domains import is_valid_domain
from firmweave.plans.fusion import COMPANY_FIELDS, fuse_entities, link_stacked_records
from firmweave.sources.catalog import LISTING, SOCIAL, WEBSITE, align_mixed_records
from firmweave.sources.deliveries import (
    DELIVERIES_TABLE,
    validate_headers,
    read_mixed_records,
    read_records,
    split_records,
    deduplicate_files,
)
from firmweave.sources.tables import read_table
from firmweave.workspace import run_concurrently, new_temp_path, stage, store


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the deliveries that fail header validation, with their full contents and validation errors."""
    return validate_headers(files).where("NOT accepted").drop("header", "accepted")


def fuse_deliveries(files: DataFrame) -> DataFrame:
    """Fuse all accepted deliveries. Files are deduplicated so repeated listings do not appear to share a domain."""
    records = align_mixed_records(
        read_mixed_records(deduplicate_files(files)), "domain", *COMPANY_FIELDS
    )
    # Linking reads one source at a time, so sorting by source enables data skipping.
    parsed = stage(records.sortWithinPartitions("source"), "records")
    return fuse_entities(link_stacked_records(parsed.where(is_valid_domain("domain"))))


def export_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's header against its source schema."""
    validation_results = validate_headers(read_table(spark, data_dir, DELIVERIES_TABLE))
    return validation_results.select(
        "file_id", "source", "accepted", "missing_columns", "extra_columns"
    )


def read_social_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted social deliveries: comma-separated, with multiline quoted fields."""
    return read_records(read_table(spark, data_dir, DELIVERIES_TABLE), SOCIAL)


def read_listing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted listing deliveries: comma-separated, one record per line."""
    return read_records(read_table(spark, data_dir, DELIVERIES_TABLE), LISTING)


def read_website_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted website deliveries: semicolon-separated, one record per line."""
    return read_records(read_table(spark, data_dir, DELIVERIES_TABLE), WEBSITE)


def ragged_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose field count differs from the header's. The reader silently pads or truncates these."""
    records = split_records(read_table(spark, data_dir, DELIVERIES_TABLE))
    field_counts = records.selectExpr(
        "file_id",
        "record_no",
        "source",
        "header_fields",
        "size(fields) AS record_fields",
    )
    return field_counts.where("header_fields <> record_fields")


def fuse_delivered_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fuse directly from the landing zone, overwriting the ``fused`` and ``rejected_files`` tables."""
    output_dir = output_dir or new_temp_path(spark, "deliveries")
    files = read_table(spark, data_dir, DELIVERIES_TABLE)
    write_rejected = partial(
        store, rejected_files(files), f"{output_dir}/rejected_files"
    )
    _, fused = run_concurrently(
        spark,
        [write_rejected, lambda: store(fuse_deliveries(files), f"{output_dir}/fused")],
    )
    return fused
