"""Apply the change feeds to the sources and fused records, and track change history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros

from firmweave.operators.frames import sql, union_all
from firmweave.operators.membership import rows_with_keys, rows_without_keys
from firmweave.operators.ranking import scan_groups
from firmweave.plans.fusion import (
    COMPANY_FIELDS,
    FUSED_COLUMNS,
    fuse_entities,
    link_stacked_records,
    vote_and_score,
)
from firmweave.plans.stored_fusion import FusedTable
from firmweave.sources.catalog import SOURCES
from firmweave.sources.feeds import (
    IS_UPSERT,
    STACKED_KEY,
    get_latest_messages,
    read_feeds,
    stack_messages,
    stack_records,
    usable_messages,
)
from firmweave.sources.record_store import FeedProgressTracker, RecordStore
from firmweave.sources.tables import SourceTables
from firmweave.workspace import new_temp_path, stage, stage_unless_small, store

BATCHES_PER_RUN = 3
LOOKBACK_MICROS = timedelta(days=7) // timedelta(microseconds=1)


def apply_changes(records_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply each key's latest upsert or delete to the stacked records, replacing or removing all rows for that key."""
    unchanged_df = rows_without_keys(records_df, changes_df.select(*STACKED_KEY))
    return unchanged_df.unionByName(
        changes_df.where(IS_UPSERT).select(*records_df.columns)
    )


def get_updated_records(
    tables: SourceTables, messages_df: DataFrame, *fields: str
) -> DataFrame:
    """Stack the given fields of the valid source rows and apply the stacked change messages to them."""
    changes_df = stage(get_latest_messages(messages_df, STACKED_KEY), "changes")
    return stage_unless_small(
        apply_changes(stack_records(tables.valid(), *fields), changes_df), "records"
    )


def diff_fused_records(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Fuse two snapshots of the stacked records and return the change type and counts for each domain that differs."""
    snapshots = {"before": before_df, "after": after_df}
    entities_df = union_all(
        link_stacked_records(df).withColumn("state", lit(name))
        for name, df in snapshots.items()
    )
    record_counts_df = (
        vote_and_score(entities_df)
        .groupBy(*FUSED_COLUMNS)
        .agg(*sql(*(f"count_if(state = '{name}') AS `{name}`" for name in snapshots)))
    )
    per_domain_df = record_counts_df.groupBy("domain").agg(
        *sql(
            "CASE WHEN sum(before) = 0 THEN 'added' WHEN sum(after) = 0 THEN 'removed' ELSE 'changed' END AS change",
            "sum(before) AS records_before",
            "sum(after) AS records_after",
            "sum(greatest(before - after, 0)) AS records_removed",
            "sum(greatest(after - before, 0)) AS records_added",
            "max(score) FILTER (WHERE before > 0) AS score_before",
            "max(score) FILTER (WHERE after > 0) AS score_after",
        )
    )
    return per_domain_df.where("records_removed + records_added > 0")


def build_version_history(feeds: SourceTables) -> DataFrame:
    """Build an SCD Type 2 history: one row per record version, valid until the record's next change message."""
    fields = ("address", "name", "phone")
    versioned_df = scan_groups(
        stack_messages(feeds, *fields).distinct(),
        keys=STACKED_KEY,
        order=["changed_at", "update_id"],
        running_counts={"version": expr(IS_UPSERT)},
        next_values={"valid_to": col("changed_at")},
    )
    return versioned_df.where(IS_UPSERT).selectExpr(
        "source",
        "update_id",
        "domain",
        *fields,
        "int(version) AS version",
        "changed_at AS valid_from",
        "valid_to",
    )


def apply_source_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES_PER_RUN,
) -> DataFrame:
    """Merge the change feeds into stored copies of the sources under ``sources`` and return their current rows.

    A later run with the same ``output_dir`` resumes where this one stopped.
    """
    output_dir = output_dir or new_temp_path(spark, "updated")
    stores = {
        s: RecordStore(spark, f"{output_dir}/sources/{s.name}", s.schema, s.record_key)
        for s in SOURCES
    }

    def load_initial() -> None:
        SourceTables.read(spark, data_dir).run(
            lambda source, df: stores[source].load(df)
        )

    def apply_batch(batch_id: int, feeds: SourceTables) -> None:
        feeds.transform(usable_messages).run(
            lambda source, messages_df: stores[source].merge(batch_id, messages_df)
        )

    FeedProgressTracker(spark, f"{output_dir}/progress").catch_up(
        read_feeds(spark, data_dir), load_initial, apply_batch, batches
    )
    current_tables = SourceTables(
        {source: record_store.read() for source, record_store in stores.items()}
    )
    return current_tables.stacked(
        "domain",
        "address",
        "name",
        "category",
        "phone",
        "country",
        "region",
        keep=("update_id",),
    )


def incremental_fusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES_PER_RUN,
) -> DataFrame:
    """Update the ``fused`` table incrementally, recomputing only the records that each batch may have affected.

    A later run with the same ``output_dir`` resumes where this one stopped.
    """
    output_dir = output_dir or new_temp_path(spark, "incremental")
    initial_df = stack_records(
        SourceTables.read(spark, data_dir).valid(), *COMPANY_FIELDS
    )
    record_store = RecordStore(
        spark,
        f"{output_dir}/records",
        initial_df.schema.toNullable().toDDL(),
        STACKED_KEY,
    )
    fused_table = FusedTable(spark, output_dir)

    def load_initial() -> None:
        fused_table.load(record_store.load(initial_df))

    def apply_batch(batch_id: int, feeds: SourceTables) -> None:
        fused_table.revise(
            batch_id,
            record_store.merge(batch_id, stack_messages(feeds, *COMPANY_FIELDS)),
            record_store,
        )

    FeedProgressTracker(spark, f"{output_dir}/progress").catch_up(
        read_feeds(spark, data_dir), load_initial, apply_batch, batches
    )
    return fused_table.read()


def fused_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the domains that consumers need to refresh: those whose fused records the feeds add, remove or change."""
    messages_df = stack_messages(read_feeds(spark, data_dir), *COMPANY_FIELDS)
    changes_df = stage(get_latest_messages(messages_df, STACKED_KEY), "changes")
    affected_domains_df = stage_unless_small(
        changes_df.select("domain").distinct(), "touched"
    )
    records_df = stack_records(SourceTables.read(spark, data_dir), *COMPANY_FIELDS)
    before_df = stage(rows_with_keys(records_df, affected_domains_df), "before")
    return diff_fused_records(
        before_df, stage(apply_changes(before_df, changes_df), "after")
    )


def fused_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Fuse the sources as of a point in time, by default one week before the latest change.

    The cutoff uses event time, so late-arriving messages for changes up to that time are included.
    """
    messages_df = stack_messages(read_feeds(spark, data_dir), *COMPANY_FIELDS)
    if as_of is None:
        (latest_micros,) = messages_df.selectExpr(
            "coalesce(max(unix_micros(changed_at)), 0)"
        ).first()
        cutoff = timestamp_micros(lit(latest_micros - LOOKBACK_MICROS))
    else:
        cutoff = lit(as_of)
    as_of_messages_df = messages_df.where(col("changed_at") <= cutoff)
    return fuse_entities(
        link_stacked_records(
            get_updated_records(
                SourceTables.read(spark, data_dir), as_of_messages_df, *COMPANY_FIELDS
            )
        )
    )


def source_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``history`` table from the change feeds: every version of every record, with its validity period."""
    output_path = f"{output_dir or new_temp_path(spark, 'history')}/history"
    return store(build_version_history(read_feeds(spark, data_dir)), output_path)
