"""Maintain current records and fused records from the streaming change feeds."""

from pyspark.sql import DataFrame, SparkSession

from firmweave.plans.fusion import COMPANY_FIELDS
from firmweave.plans.stored_fusion import FusedTable
from firmweave.sources.batch_tables import KeyedTable
from firmweave.sources.catalog import LISTING
from firmweave.sources.feeds import (
    IS_UPSERT,
    STACKED_KEY,
    get_latest_messages,
    stack_messages,
    stream_feeds,
    usable_messages,
)
from firmweave.streaming.runner import run_stream
from firmweave.workspace import new_temp_path


def stream_latest_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each listing into ``listings``, handling replayed and out-of-order messages."""
    output_dir = output_dir or new_temp_path(spark, "latest-records")
    messages = usable_messages(LISTING, stream_feeds(spark, data_dir, LISTING)[LISTING])
    latest_messages = get_latest_messages(messages, LISTING.record_key)
    listings = KeyedTable(
        spark,
        f"{output_dir}/listings",
        latest_messages.schema.toDDL(),
        LISTING.record_key,
    )
    run_stream(latest_messages, listings.replace, output_dir, every)
    return (
        listings.read()
        .where(IS_UPSERT)
        .select("update_id", "changed_at", *LISTING.columns)
    )


def stream_fusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Fuse the three feeds into the ``fused`` table, updating a domain whenever one of its records changes.

    Streaming state is keyed by record rather than by domain to avoid skew from platform domains with
    many listings. The current records are stored in ``records``.
    """
    output_dir = output_dir or new_temp_path(spark, "stream-fusion")
    latest_messages = get_latest_messages(
        stack_messages(stream_feeds(spark, data_dir), *COMPANY_FIELDS), STACKED_KEY
    )
    records = KeyedTable(
        spark, f"{output_dir}/records", latest_messages.schema.toDDL(), STACKED_KEY
    )
    fused = FusedTable(spark, output_dir)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        fused.revise(batch_id, records.replace(batch_id, batch_df), records)

    run_stream(latest_messages, process_batch, output_dir, every)
    return fused.read()
