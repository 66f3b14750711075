"""Sort and rank rows without sending a large group, or the whole table, through a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lead,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from firmweave.operators.skew import find_hot_keys, key_hash
from firmweave.sizing import get_shuffle_partitions
from firmweave.workspace import stage, stage_unless_small

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark also applies limits of up to 1,000 before the shuffle, so even a hot key shuffles at most
    ``limit`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(f"position <= {limit}")


def sort_evenly(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally into evenly sized partitions, even if a third of the rows have the same sort key."""
    # Range bounds are sampled in a separate scan, so materialise first to keep the tie-breaker ID deterministic.
    indexed_df = stage(df, "unsorted").withColumn(
        "_place", monotonically_increasing_id()
    )
    return indexed_df.orderBy(*order, "_place").drop("_place")


def number_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Assign a global, gap-free, 1-based ``position``. Tied rows get consecutive positions.

    Each task sorts and numbers one range partition, and the partition sizes then determine the offsets.
    """
    id_columns = {
        _SLICE_COLUMN: spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = stage(sort_evenly(df, order).withColumns(id_columns), "sorted")
    # IDs are consecutive within a partition, so the offset maps its last ID to the cumulative row count.
    cumulative_count = F.sum(count("*")).over(Window.orderBy(_SLICE_COLUMN))
    partition_offsets = sorted_df.groupBy(_SLICE_COLUMN).agg(
        (cumulative_count - F.max("_place")).alias("_offset")
    )
    joined_df = sorted_df.join(broadcast(partition_offsets), _SLICE_COLUMN)
    return joined_df.select(expr("_offset + _place AS position"), *df.columns)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    running_counts: Mapping[str, Column],
    next_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute running counts and lead values per group, range partitioning hot keys to avoid window skew.

    Args:
        keys: The grouping columns. They must not be null.
        order: A sort order with no ties within a group.
        running_counts: Columns to add, each a running count of the rows that meet a condition.
        next_values: Columns to add, each an expression's value in the next row, or null in the group's last row.
    """
    next_values = next_values or {}
    df = stage_unless_small(df, "unscanned")
    hot_keys = find_hot_keys({"rows": df}, key_hash(keys))
    if not hot_keys:
        return _scan_with_window(df, keys, order, running_counts, next_values)
    non_skewed_df = _scan_with_window(
        df.where(~hot_keys.matches()), keys, order, running_counts, next_values
    )
    skewed_df = _scan_in_slices(
        df.where(hot_keys.matches()), keys, order, running_counts, next_values
    )
    return non_skewed_df.unionByName(skewed_df)


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    running_counts: Mapping[str, Column],
    next_values: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {
        name: count_if(condition).over(running_window)
        for name, condition in running_counts.items()
    }
    return df.withColumns(
        counts | {name: lead(value).over(window) for name, value in next_values.items()}
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    running_counts: Mapping[str, Column],
    next_values: Mapping[str, Column],
) -> DataFrame:
    """Scan each range partition (slice) of a group, then propagate counts and lead values across slice boundaries."""
    slice_keys = [*keys, _SLICE_COLUMN]
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    sliced_df = partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())

    # Wrap values in a struct to distinguish a null in the next row from there being no next row.
    wrapped = {
        name: struct(value.alias("value")) for name, value in next_values.items()
    }
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    first_values = {
        f"_first_{name}": first(value).over(slice_window)
        for name, value in wrapped.items()
    }
    scanned_df = stage(
        _scan_with_window(
            sliced_df.withColumns(first_values),
            slice_keys,
            order,
            running_counts,
            wrapped,
        ),
        "slices",
    )

    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    # One row per hot key and range partition.
    boundaries_df = scanned_df.groupBy(*slice_keys).agg(
        *(
            (F.sum(F.max(name)).over(group_window) - F.max(name)).alias(
                f"_before_{name}"
            )
            for name in running_counts
        ),
        *(
            lead(first(f"_first_{name}")).over(group_window).alias(f"_after_{name}")
            for name in wrapped
        ),
    )
    return scanned_df.join(broadcast(boundaries_df), slice_keys).select(
        *df.columns,
        *((col(name) + col(f"_before_{name}")).alias(name) for name in running_counts),
        *(coalesce(name, f"_after_{name}")["value"].alias(name) for name in wrapped),
    )
