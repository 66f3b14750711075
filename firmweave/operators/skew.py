"""Skew-aware joins and group aggregations.

Adaptive query execution (AQE) cannot split a window partition, a full outer join or a join with an
aggregate on one side, which covers nearly all of fusion. Hot keys are therefore detected by sampling
and salted here. The sample only affects partitioning; it never changes a result.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from firmweave.operators.frames import alias_columns, union_all
from firmweave.sizing import (
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    fits_broadcast,
    input_bytes,
    is_small,
    disable_broadcast,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Expected number of sampled rows for the smallest key that can be hot.
_HOT_KEY_SAMPLE_HITS = 40
# The hot key threshold as a fraction of an average task's rows, and the salt count at that threshold.
_HOT_KEY_TASK_FRACTION = 0.5
_SALTS_AT_HOT_THRESHOLD = 32
# More salts or salted keys per task than this would not improve load balancing.
_MAX_SALTS_PER_TASK = 16
_MAX_HOT_KEYS_PER_TASK = 4
# Typical Parquet row group size. Spark reads each row group in a single task.
_ROW_GROUP_BYTES = 128 * 2**20

logger = logging.getLogger(__name__)


class HotKey(NamedTuple):
    """A skewed key value. Its rows in ``table``, the table with most of them, are split into ``salts`` buckets."""

    value: object
    table: str
    salts: int


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The hot values of a key expression. Each is known to occur at least twice in its table."""

    key: Column
    found: Sequence[HotKey] = ()

    def __bool__(self) -> bool:
        return bool(self.found)

    def matches(self) -> Column:
        """Return whether a row's key is hot."""
        return self._is_among([hot_key.value for hot_key in self.found])

    def held_by(self, table: str) -> Column:
        """Return whether a row's key is hot and has more rows in ``table`` than in any other table."""
        return self._is_among(
            [hot_key.value for hot_key in self.found if hot_key.table == table]
        )

    def one_salt(self) -> Column:
        """Return a salt for a hot row, based on its position in the partition so that duplicates are spread too."""
        return pmod(F.hash(monotonically_increasing_id()), self._salt_count)

    def salts(self, table: str) -> Column:
        """Return a row's salts: one on a hot key's skewed side, all on the other sides, and 0 for other keys."""
        return (
            when(~self.matches(), array(lit(0)))
            .when(self.held_by(table), array(self.one_salt()))
            .otherwise(sequence(lit(0), self._salt_count - 1))
        )

    def in_fixed_order(
        self, df: DataFrame, table: str, from_files: bool = False
    ) -> DataFrame:
        """Sort the rows to be salted by content, so that salts are deterministic across task retries.

        This costs a second scan and a sort. Set ``from_files`` to skip both for rows read directly from files.
        """
        if from_files or all(hot_key.table != table for hot_key in self.found):
            return df
        # The hash skips nulls, so include the row as JSON to capture which columns are null.
        row_struct = struct(*df.columns)
        hot_df = df.where(self.held_by(table)).sortWithinPartitions(
            xxhash64(row_struct, to_json(row_struct))
        )
        return hot_df.union(df.where(~self.held_by(table)))

    def _is_among(self, values: list) -> Column:
        return self.key.isNotNull() & self.key.isin(values)

    @cached_property
    def _salt_count(self) -> Column:
        entries = [
            lit(item)
            for hot_key in self.found
            for item in (hot_key.value, hot_key.salts)
        ]
        return create_map(*entries)[self.key] if entries else lit(1)


def key_hash(columns: Sequence[str]) -> Column:
    """Hash a composite key. Equal values of different integer types get the same hash."""
    return expr(f"xxhash64({', '.join(f'string(`{column}`)' for column in columns)})")


def find_hot_keys(tables: Mapping[str, DataFrame], key: Column) -> HotKeys:
    """Sample the named tables to detect the values of ``key`` that would overload a join task.

    A key's load is its output row count: the product of its row counts in the tables. A few thousand rows
    on each of two sides are therefore hot however small the tables are, so detection is only skipped for a
    single small table. Smaller inputs are sampled at a higher rate, up to 100%.
    """
    if len(tables) == 1 and is_small(*tables.values()):
        return HotKeys(key)
    keys_df = union_all(
        df.select(*alias_columns(key=key, table=lit(name)))
        for name, df in tables.items()
    )
    min_rows = max(2, HOT_KEY_ROWS.of(keys_df.sparkSession))
    num_tasks = get_shuffle_partitions(keys_df.sparkSession)
    budget_fraction = SMALL_INPUT_BYTES.of(keys_df.sparkSession) / max(
        1, input_bytes(keys_df)
    )
    fraction = min(1.0, max(_HOT_KEY_SAMPLE_HITS / min_rows, budget_fraction))
    total_rows, candidates = _sample_heavy_hitters(
        keys_df, list(tables), fraction, _MAX_HOT_KEYS_PER_TASK * num_tasks
    )
    threshold = max(min_rows, _HOT_KEY_TASK_FRACTION * total_rows / num_tasks)
    hot_keys = [
        HotKey(
            value=candidate.key,
            table=max(tables, key=candidate.asDict().get),
            salts=min(
                math.ceil(_SALTS_AT_HOT_THRESHOLD * candidate.load / threshold),
                _MAX_SALTS_PER_TASK * num_tasks,
            ),
        )
        for candidate in candidates
        if candidate.load >= threshold
    ]
    if hot_keys:
        logger.info(
            "Spreading %d hot keys of %s; the hottest is %s.",
            len(hot_keys),
            ", ".join(tables),
            hot_keys[0],
        )
    return HotKeys(key, hot_keys)


def explode_salts(df: DataFrame, salts: Column) -> DataFrame:
    """Replicate each row once per salt."""
    return df.withColumn(SALT_COLUMN, explode(salts))


def repartition_salted(salted_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Shuffle one side of a many-to-many join into a fixed number of partitions.

    AQE sizes partitions by their input, and would coalesce the salts of a key that is skewed only in the output.
    """
    return salted_df.repartition(
        get_shuffle_partitions(salted_df.sparkSession), *on, SALT_COLUMN
    )


def skew_aware_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner equi-join, salting the keys that are hot on either side.

    Both sides are read twice, so stage them first if they are expensive to compute.
    """
    hot_keys = find_hot_keys({"left": left, "right": right}, key_hash(on))
    if not hot_keys:
        return left.join(right, list(on))
    salted_left, salted_right = (
        repartition_salted(side, on) for side in _salt_join_sides(left, right, hot_keys)
    )
    return salted_left.join(salted_right, [*on, SALT_COLUMN]).drop(SALT_COLUMN)


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key. Broadcast it if its measured size fits, otherwise salt hot keys.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A look-up cannot be a {how} join.")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return _salted_join(
        df,
        disable_broadcast(lookup_df),
        on,
        how,
        find_hot_keys({"left": df}, key_hash(on)),
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. The grouping keys must not be null."""
    hot_keys = find_hot_keys({"left": df}, key_hash(keys))
    if not hot_keys:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    aggregated_df = df.groupBy(*keys).agg(*alias_columns(**aggregates))
    return _salted_join(df, aggregated_df, keys, "left", hot_keys).select(
        *df.columns, *aggregates
    )


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input whose scan is too small to use every core. Call before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    leaves_cores_idle = (
        input_bytes(df) < num_cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores, *keys) if leaves_cores_idle else df


def _sample_heavy_hitters(
    df: DataFrame, tables: Sequence[str], fraction: float, limit: int
) -> tuple[float, list[Row]]:
    """Return the estimated total row count and the top keys by ``load``, with their sample counts per table."""
    # A key sampled once may well be unique, so its count is not extrapolated.
    load_sql = " * ".join(
        f"IF(`{name}` > 1, `{name}` / {fraction}D, 1)" for name in tables
    )
    table_counts = (count_if(col("table") == name).alias(name) for name in tables)
    counts_df = (
        df.sample(fraction, seed=1)
        .where("key IS NOT NULL")
        .rollup("key")
        .agg(*table_counts)
    )
    # The rollup's grand total has a null key, so it sorts first.
    rows = (
        counts_df.selectExpr("*", f"{load_sql} AS load")
        .orderBy(isnotnull("key"), desc("load"))
        .take(1 + limit)
    )
    return (
        sum(total[name] for total in rows[:1] for name in tables) / fraction,
        rows[1:],
    )


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    if not hot_keys:
        return left.join(right, list(on), how)
    salted_left, salted_right = _salt_join_sides(left, right, hot_keys)
    return salted_left.join(salted_right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)


def _salt_join_sides(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys
) -> list[DataFrame]:
    sides = {"left": left, "right": right}
    return [
        explode_salts(hot_keys.in_fixed_order(df, name), hot_keys.salts(name))
        for name, df in sides.items()
    ]
