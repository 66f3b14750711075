"""Crash-safe Parquet tables written in numbered batches.

Each batch has its own directory, which readers skip until Spark commits it with a completion marker.
Rerunning a batch overwrites its directory, so writes are idempotent and no rows are lost or duplicated.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from firmweave.operators.frames import create_local_dataframe, union_all
from firmweave.operators.membership import rows_with_keys, rows_without_keys
from firmweave.operators.skew import with_group_aggregates
from firmweave.workspace import (
    COMPLETION_MARKER,
    glob_paths,
    delete_folder,
    stage_unless_small,
    store,
)


class AppendTable:
    """A table to which each batch appends rows under ``<path>/batch=<number>``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: set[int] = set()

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        stored_df = store(df, self._folder(batch_id))
        self._written.add(batch_id)
        return stored_df

    def expire(self, before: int) -> None:
        """Delete the batches this instance wrote with IDs below ``before``. Batches from other runs are kept."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            delete_folder(self.spark, self._folder(batch_id))
            self._written.remove(batch_id)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the sorted IDs of the committed batches, optionally only those below ``before``."""
        markers = glob_paths(self.spark, f"{self._folder('*')}/{COMPLETION_MARKER}")
        batch_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the committed batches, optionally only those with IDs below ``before``."""
        return self.read_batches(self.batches(before))

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches."""
        batch_paths = [self._folder(batch_id) for batch_id in batch_ids]
        if not batch_paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*batch_paths)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/batch={batch_id}"


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for its keys without rewriting other rows.

    It consists of a snapshot and subsequent changes. Once ``max_changes`` batches accumulate, they are
    compacted into a new snapshot, and directories with lower batch IDs are no longer read. A run retains the
    previous snapshot for in-flight readers and deletes any older batches that it wrote itself.
    Null keys are allowed only in the initial snapshot, and no batch can replace those rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 16,
    ):
        self.key = list(key)
        self.max_changes = max_changes
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, _batch bigint, _is_row boolean"
        )

    def load(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` as a full snapshot as of a batch, and return the stored rows."""
        return self._snapshots.append(batch_id, df)

    def replace(
        self, batch_id: int, df: DataFrame, touched: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with matching keys, and return the upserted rows as stored.

        Args:
            touched: Additional keys whose existing rows are deleted, even if ``df`` has no replacement for them.
        """
        snapshot_ids, pending_ids = self._parts(before=batch_id)
        if len(pending_ids) >= self.max_changes:
            self.load(pending_ids[-1], self.read(before=batch_id))
            for superseded_id in snapshot_ids:
                self._snapshots.expire(before=superseded_id)
                self._changes.expire(before=superseded_id + 1)
        change_dfs = [df.withColumn("_is_row", lit(True))]
        if touched is not None:
            change_dfs.append(touched.select(*self.key, lit(False).alias("_is_row")))
        stored_df = self._changes.append(
            batch_id, union_all(change_dfs).withColumn("_batch", expr(f"{batch_id}L"))
        )
        return stored_df.where("_is_row").select(*df.columns)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of its last committed batch, or as it was ``before`` a given batch.

        Args:
            only: Distinct values of a subset of the key columns, used to filter rows before resolving versions.
        """
        snapshot_ids, pending_ids = self._parts(before)
        snapshot_df = self._snapshots.read_batches(snapshot_ids)
        changes_df = self._changes.read_batches(pending_ids)
        if only is not None:
            snapshot_df = rows_with_keys(snapshot_df, only)
            changes_df = rows_with_keys(changes_df, only)
        if not pending_ids:
            return snapshot_df
        current_df = changes_df.where("_is_row")
        if len(pending_ids) > 1:
            with_latest_df = with_group_aggregates(
                changes_df.dropna(subset=self.key), self.key, _latest=F.max("_batch")
            )
            current_df = with_latest_df.where("_is_row AND _batch = _latest").drop(
                "_latest"
            )
        if snapshot_ids:
            current_df = union_all(
                [
                    current_df,
                    rows_without_keys(
                        snapshot_df, changes_df.select(*self.key).distinct()
                    ),
                ]
            )
        return current_df.select(*snapshot_df.columns)

    def read_unchanged(
        self, batch_id: int, replaced_df: DataFrame, only: DataFrame
    ) -> DataFrame:
        """Read the table as it was before a batch, excluding the keys it replaced, given in ``replaced_df``.

        All stored versions are filtered in one pass and staged, so later steps do not rescan the table.

        Args:
            only: Distinct values of a subset of the key columns. Only matching rows are returned.
        """
        snapshot_ids, pending_ids = self._parts(before=batch_id)
        snapshot_df = self._snapshots.read_batches(snapshot_ids)
        stored_df = snapshot_df.selectExpr(
            "*", "-1L AS _batch", "true AS _is_row"
        ).union(self._changes.read_batches(pending_ids))
        versions_df = stage_unless_small(rows_with_keys(stored_df, only), "versions")
        tombstones_df = replaced_df.selectExpr(
            *self.key, f"{batch_id}L AS _batch", "false AS _is_row"
        )
        with_latest_df = with_group_aggregates(
            union_all([versions_df, tombstones_df]), self.key, _latest=F.max("_batch")
        )
        # Rows with a null key column may get a null aggregate, and are never replaced.
        return with_latest_df.where("IF(_batch < _latest, false, _is_row)").select(
            *snapshot_df.columns
        )

    def read_unresolved(self, before: int | None = None) -> DataFrame:
        """Read the current rows along with some superseded versions. Unlike ``read``, this requires no join."""
        snapshot_ids, pending_ids = self._parts(before)
        snapshot_df = self._snapshots.read_batches(snapshot_ids)
        return snapshot_df.union(
            self._changes.read_batches(pending_ids)
            .where("_is_row")
            .select(*snapshot_df.columns)
        )

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or ``None`` if there is none."""
        snapshot_ids, pending_ids = self._parts(None)
        return max([*snapshot_ids, *pending_ids], default=None)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the subsequent changes."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches(before)
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
