"""Size checks that operators use to choose between a simple plan and one for large or skewed data.

The choice of plan never affects results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json


@dataclass(frozen=True)
class ConfigThreshold:
    """A threshold that can be overridden per session through the Spark config key in ``setting``."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Inputs below this on-disk size fit in one task: they may be broadcast, and their keys are counted, not sampled.
SMALL_INPUT_BYTES = ConfigThreshold("spark.firmweave.smallInputBytes", 8 * 2**20)
# A DataFrame derived from a small input is broadcast only if its uncompressed serialized size is below this.
BROADCAST_BYTES = ConfigThreshold("spark.firmweave.broadcastBytes", 64 * 2**20)
# A key with fewer rows than this is never split across tasks.
HOT_KEY_ROWS = ConfigThreshold("spark.firmweave.hotKeyRows", 20_000)
# A table is prefiltered with a Bloom filter before a join with a key set that is this many times smaller.
BLOOM_FILTER_RATIO = ConfigThreshold("spark.firmweave.filterRatio", 8)
# Maximum Bloom filter size in 64-bit words. The false positive rate stays low up to about eight keys per word.
BLOOM_FILTER_WORDS = ConfigThreshold("spark.firmweave.filterWords", 2**21)
# Candidate blocks with more rows than this are split into sub-blocks before comparison.
LARGE_BLOCK_ROWS = ConfigThreshold("spark.firmweave.crowdedBlockRows", 48)
# A contracted graph with at most this many edges is processed in a final single-task pass.
FINAL_PASS_EDGES = ConfigThreshold("spark.firmweave.lastEdges", 200_000)
# Target number of output rows per task for steps that expand each input row into several.
EXPANDING_ROWS = ConfigThreshold("spark.firmweave.expandingRows", 100_000)
# Word lists up to this length are inlined in expressions; longer lists are joined.
INLINE_WORDS = ConfigThreshold("spark.firmweave.inlineWords", 2_000)
# Maximum number of new files per streaming micro-batch.
FILES_PER_BATCH = ConfigThreshold("spark.firmweave.filesPerBatch", 10_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def input_bytes(rows: DataFrame) -> int:
    """Return the total on-disk size of the inputs to ``rows``. An input of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def is_small(*dfs: DataFrame) -> bool:
    """Return whether the combined inputs of the DataFrames fit in a single task."""
    return sum(map(input_bytes, dfs)) < SMALL_INPUT_BYTES.of(dfs[0].sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Small files can decompress or explode into a large table, so the serialized size of the rows is checked too.
    """
    if not is_small(df):
        return False
    [(serialized_bytes,)] = df.select(
        F.sum(octet_length(to_json(struct("*"))))
    ).collect()
    return (serialized_bytes or 0) < BROADCAST_BYTES.of(df.sparkSession)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not auto-broadcast an oversized DataFrame because its files are small."""
    return df.hint("merge") if is_small(df) else df
