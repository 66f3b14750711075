"""Incrementally merge change feeds into stored records."""

import logging
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from firmweave.operators.frames import create_local_dataframe, sql, union_all
from firmweave.operators.membership import rows_with_keys, rows_without_keys
from firmweave.sources.batch_tables import KeyedTable
from firmweave.sources.feeds import (
    CHANGE_METADATA_COLUMNS,
    CHANGE_METADATA_SCHEMA,
    IS_UPSERT,
    get_latest_messages,
)
from firmweave.sources.tables import SourceTables
from firmweave.workspace import stage, stage_unless_small, temporary_tables

INITIAL_BATCH = 0
# Before the first message batch, no changes have been applied and no files consumed.
FIRST_BATCH = INITIAL_BATCH + 1

# A file rewritten at the same path is treated as a new file.
_FILE_ID_EXPR = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"

logger = logging.getLogger(__name__)


class RecordStore:
    """Stores the current version of each record.

    Updated records retain their latest change metadata and deleted records are kept as tombstones, so
    replayed or stale messages have no effect.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._table = KeyedTable(
            spark, path, f"{schema}, {CHANGE_METADATA_SCHEMA}", key
        )

    def load(self, rows: DataFrame) -> DataFrame:
        """Write the initial snapshot. Duplicate and null keys are allowed."""
        # Writing the change metadata as null columns lets scans for changed records skip these files.
        null_metadata = (
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in CHANGE_METADATA_COLUMNS.items()
        )
        return self._table.load(INITIAL_BATCH, rows.selectExpr("*", *null_metadata))

    def merge(self, batch_id: int, messages: DataFrame) -> DataFrame:
        """Merge a batch of valid messages and return those that changed a record."""
        key = self._table.key
        stored = self._table.read_unresolved(before=batch_id)
        candidates = [messages.selectExpr(*stored.columns, "false AS is_stored")]
        # Compare new messages with the stored versions of their keys. Stored versions win ties, so replays are ignored.
        if batch_id > FIRST_BATCH:
            versions = stored.where("update_id IS NOT NULL").selectExpr(
                *key, *CHANGE_METADATA_COLUMNS, "true AS is_stored"
            )
            candidates.append(
                rows_with_keys(
                    versions,
                    stage_unless_small(messages.select(*key).distinct(), "batch-keys"),
                )
            )
        latest_messages = get_latest_messages(
            union_all(candidates), key, tie_break="is_stored"
        )
        return self._table.replace(
            batch_id, latest_messages.where("NOT is_stored").drop("is_stored")
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current records or the snapshot ``before`` a batch, optionally filtered to the keys in ``only``."""
        return self._table.read(before, only).where(IS_UPSERT)

    def read_unchanged(
        self, batch_id: int, replaced: DataFrame, only: DataFrame
    ) -> DataFrame:
        """Read the records from before a batch that match the keys in ``only``, excluding those it ``replaced``."""
        return self._table.read_unchanged(batch_id, replaced, only).where(IS_UPSERT)


class FeedProgressTracker:
    """Processes new feed files in batches and tracks consumed files across runs.

    ``received_at`` is only used to split new messages into batches, so late messages are applied regardless of their
    timestamp. A batch is committed once fully applied, and a file is consumed once all its batches are committed.
    After an interruption, the next run reuses the incomplete batch's ID and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._consumed = KeyedTable(spark, path, "file string", ["file"])

    def catch_up(
        self,
        feeds: SourceTables,
        load: Callable[[], None],
        apply: Callable[[int, SourceTables], None],
        batches: int,
    ) -> None:
        """Apply messages from files added since the last run, split into at most ``batches`` equal time ranges.

        Args:
            feeds: The messages, read directly from their files.
            load: Runs the initial load. Skipped if a previous run completed it.
            apply: Called with each batch's ID and messages. Must be idempotent, as messages can be redelivered.
        """
        if batches < 1:
            raise ValueError("A run needs at least one batch.")
        empty_df = create_local_dataframe(self._spark, [], "file string")
        if self._consumed.last_batch() is None:
            load()
            self._consumed.load(INITIAL_BATCH, empty_df)
        with_file_id = feeds.transform(
            lambda _, df: df.withColumn("file", expr(_FILE_ID_EXPR))
        )
        received_times = with_file_id.stacked(
            keep=("file", "unix_micros(received_at) AS time")
        )
        file_time_ranges = received_times.groupBy("file").agg(
            *sql("min(time) AS first", "max(time) AS last")
        )
        new_files = stage(
            rows_without_keys(file_time_ranges, self._consumed.read()), "landed-files"
        )
        first, last = new_files.selectExpr("min(first)", "max(last)").first()
        if first is None:
            return
        pending = feeds
        next_batch_id = self._consumed.last_batch() + 1
        if next_batch_id > FIRST_BATCH:
            pending = with_file_id.transform(
                lambda _, df: rows_with_keys(df, new_files.select("file")).drop("file")
            )
        for batch_id, (start, end) in enumerate(
            _split_range(first, last, batches), next_batch_id
        ):
            time_filter = f"received_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            with temporary_tables(self._spark):
                apply(batch_id, pending.where(time_filter))
            self._consumed.replace(
                batch_id, new_files.select("file") if end == last else empty_df
            )
            logger.info("Recorded batch %d as done in %s.", batch_id, self._path)


def _split_range(first: int, last: int, num_ranges: int) -> Iterator[tuple[int, int]]:
    """Split ``first`` to ``last`` into non-overlapping ranges with inclusive bounds."""
    starts = sorted(
        {first + (last - first) * index // num_ranges for index in range(num_ranges)}
    )
    return zip(starts, [*(start - 1 for start in starts[1:]), last])
