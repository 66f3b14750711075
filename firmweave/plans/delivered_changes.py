"""Derive change feeds from new CSV deliveries, for sources that send full records instead of changes.

Deliveries are partial, so a missing record is not treated as a delete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, bit_get, col, lit, max_by, struct

from firmweave.operators.frames import sql
from firmweave.operators.membership import rows_with_keys
from firmweave.operators.skew import look_up
from firmweave.sources.catalog import Source
from firmweave.sources.deliveries import DELIVERIES_TABLE, read_mixed_records
from firmweave.sources.feeds import usable_messages
from firmweave.sources.tables import SourceTables, read_table
from firmweave.workspace import new_temp_path, stage, stage_unless_small, store


def get_latest_delivered_records(source: Source, parsed_df: DataFrame) -> DataFrame:
    """Return the latest delivered record for each of a source's record keys, as the struct ``delivered``."""
    records_df = usable_messages(source, parsed_df.where(col("source") == source.name))
    order_columns = ("delivered_at", "file_id", "record_no")
    latest_record = max_by(
        struct(*order_columns, *source.columns), struct(*order_columns)
    )
    return records_df.groupBy(*source.record_key).agg(latest_record.alias("delivered"))


def detect_upserts(
    source: Source, latest_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the latest records that equal no stored row with the same key, as upserts in the source's feed schema.

    Empty strings are treated as null. Each upsert also has its ``file_id``, the number of ``stored_rows``, whether
    the ``change`` is 'new' or 'changed', and the ``changed_columns`` in which it differs from any of those rows.
    """
    key = source.record_key
    # Bitmask of changed columns, with one bit per column.
    diff_mask_sql = " | ".join(
        f"IF(delivered.`{column}` <=> nullif(`{column}`, ''), 0, {1 << index})"
        for index, column in enumerate(source.columns)
    )
    matched_df = look_up(
        stage_unless_small(rows_with_keys(stored_df, latest_df.select(*key)), "rivals"),
        latest_df,
        key,
        "inner",
    )
    grouped = matched_df.selectExpr(*key, f"{diff_mask_sql} AS differences").groupBy(
        *key
    )
    diffs_df = grouped.agg(
        *sql(
            "count(*) AS rows",
            "min(differences) = 0 AS is_known",
            "bit_or(differences) AS bits",
        )
    )
    changed_columns = F.filter(
        lit(list(source.columns)), lambda _, index: bit_get("bits", index) == 1
    )
    return (
        latest_df.join(diffs_df, key, "left")
        .where("is_known IS NOT TRUE")
        .select(
            *sql(
                "xxhash64(delivered.file_id, delivered.record_no) AS update_id",
                "'upsert' AS change_type",
                "delivered.delivered_at AS changed_at",
                "delivered.delivered_at AS received_at",
                *(f"delivered.`{column}`" for column in (*source.columns, "file_id")),
                "coalesce(rows, 0) AS stored_rows",
                "IF(rows IS NULL, 'new', 'changed') AS change",
            ),
            array_join(changed_columns, ",").alias("changed_columns"),
        )
    )


def detect_delivered_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the delivered records that are new or differ from the stored sources, and write them as change feeds.

    The feeds overwrite ``<source>_updates.parquet`` in ``output_dir``, using the schema that the update jobs read.
    """
    output_dir = output_dir or new_temp_path(spark, "delivered-changes")
    records_df = read_mixed_records(
        read_table(spark, data_dir, DELIVERIES_TABLE), "delivered_at"
    )
    # Sort by source to enable data skipping when each source is read back.
    parsed_df = stage(records_df.sortWithinPartitions("source"), "delivered")

    def write_feed(source: Source, stored_df: DataFrame) -> DataFrame:
        latest_df = stage_unless_small(
            get_latest_delivered_records(source, parsed_df), "latest"
        )
        return store(
            detect_upserts(source, latest_df, stored_df),
            f"{output_dir}/{source.name}_updates.parquet",
        )

    def build_report(source: Source, feed_df: DataFrame) -> DataFrame:
        address_sql = "address" if source.shares_domains else "string(NULL) AS address"
        report_columns = (
            "file_id",
            "changed_at AS delivered_at",
            "stored_rows",
            "change",
            "changed_columns",
        )
        return source.align(feed_df, "domain", keep=(address_sql, *report_columns))

    return SourceTables.read(spark, data_dir).run(write_feed).per_source(build_report)
