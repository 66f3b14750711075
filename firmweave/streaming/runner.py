"""Run a streaming query that writes to tables through foreachBatch."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from firmweave.workspace import temporary_tables

# Applied unless the session sets them. State never expires, so keep it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

logger = logging.getLogger(__name__)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[int, DataFrame], object],
    output_dir: str,
    every: str | None,
) -> None:
    """Run the stream, calling ``write_batch`` with each micro-batch's ID and its new or updated rows.

    On restart, Spark replays the unfinished batch with the same ID and rows, so a ``write_batch`` that
    overwrites its previous attempt gives exactly-once output. Any tables it stages are deleted after
    each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            write_batch(batch_id, batch_df)
        logger.info("Stored micro-batch %d in %s.", batch_id, output_dir)

    conf = stream_df.sparkSession.conf
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
    )
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        query = writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()
