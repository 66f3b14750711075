"""Evaluate domain, phone and name as record linkage keys.

Pairs are counted without being materialised. The number linked by any key is derived by inclusion-exclusion from the
sizes of the groups matching on one, two and all three keys, so even a value shared by a third of all rows produces
only one group.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    trim,
    when,
)

from firmweave.functions.arrays import let
from firmweave.functions.domains import is_valid_domain
from firmweave.functions.keys import name_key, phone_key
from firmweave.functions.text import null_if_empty
from firmweave.operators.frames import (
    alias_columns,
    record,
    explode_records,
    sql,
    build_summary_table,
    union_all,
)
from firmweave.operators.skew import find_hot_keys
from firmweave.sizing import EXPANDING_ROWS
from firmweave.sources.tables import SourceTables, read_table
from firmweave.workspace import stage, stage_unless_small

LINK_KEYS = ("domain", "phone", "name")
ANY_KEY = "any"

# Each key is dropped after its grouping pass, so the widest goes first. The most skew-prone key goes last.
_GROUPING_ORDER = ("name", "phone", "domain")


def build_link_keys(prefix: str = "") -> dict[str, Column]:
    """Build an expression for each of ``LINK_KEYS`` from the columns with ``prefix``. Unusable values become null."""
    domain, phone, name = (f"{prefix}{key}" for key in LINK_KEYS)
    return {
        "domain": when(is_valid_domain(domain), col(domain)),
        "phone": null_if_empty(phone_key(phone)),
        "name": let(name_key(col(name)), lambda key: when(trim(key) != "", key)),
    }


def count_links(df: DataFrame) -> DataFrame:
    """Count the linked ``pairs`` and ``linked_rows`` for each ``link_key`` and for a match on any key."""
    keyed = df.select(
        *alias_columns(**build_link_keys(), serial=monotonically_increasing_id())
    )
    keyed = stage(
        keyed.withColumn("row_keys", _count_non_null_keys(LINK_KEYS)), "key-values"
    )
    keyed_row_count = keyed.where("row_keys > 0").count()
    groups = stage_unless_small(
        union_all(_iter_match_groups(keyed, keyed_row_count)), "key-groups"
    )
    # A row is unlinked if it forms a singleton group for each of its non-null keys.
    singleton_counts = (
        groups.where("only_row IS NOT NULL").groupBy("only_row", "row_keys").count()
    )
    unlinked = singleton_counts.where("count = row_keys").selectExpr("1L AS unlinked")

    def build_weighted_sum(value_expr: str, key: str) -> str:
        weight = (
            "IF(size(keys) % 2 = 1, 1, -1)"
            if key == ANY_KEY
            else f"int(keys = array('{key}'))"
        )
        return f"bigint(coalesce(sum({weight} * {value_expr}), 0))"

    def build_row_exprs(key: str) -> dict[str, str]:
        linked_rows_expr = (
            f"{keyed_row_count} - count(unlinked)"
            if key == ANY_KEY
            else build_weighted_sum("IF(rows > 1, rows, 0)", key)
        )
        pairs_expr = build_weighted_sum(
            "CAST(rows AS DECIMAL(13)) * CAST(rows - 1 AS DECIMAL(13)) / 2", key
        )
        return {
            "link_key": f"'{key}'",
            "pairs": pairs_expr,
            "linked_rows": linked_rows_expr,
        }

    return build_summary_table(
        groups.unionByName(unlinked, allowMissingColumns=True),
        map(build_row_exprs, (*LINK_KEYS, ANY_KEY)),
    )


def evaluate_link_keys(reviews: DataFrame) -> DataFrame:
    """Compute true, false and missed links, precision and recall for each ``link_key`` and for a match on any key."""
    keys_a = build_link_keys("a_")
    keys_b = build_link_keys("b_")
    match_flags = {
        key: coalesce(keys_a[key] == keys_b[key], lit(False)) for key in LINK_KEYS
    }
    predictions = reviews.select(
        "same_place", *alias_columns(**match_flags)
    ).withColumn(ANY_KEY, greatest(*LINK_KEYS))

    def build_row_exprs(key: str) -> dict[str, str]:
        return {
            "link_key": f"'{key}'",
            "true_links": f"count_if(`{key}` AND same_place)",
            "false_links": f"count_if(`{key}` AND NOT same_place)",
            "missed_links": f"count_if(NOT `{key}` AND same_place)",
        }

    return build_summary_table(
        predictions, map(build_row_exprs, (*LINK_KEYS, ANY_KEY))
    ).selectExpr(
        "*",
        "try_divide(true_links, true_links + false_links) AS link_precision",
        "try_divide(true_links, true_links + missed_links) AS link_recall",
    )


def link_key_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domain, phone and name as link keys by pair count and by precision and recall on reviewed pairs."""
    counts = count_links(SourceTables.read(spark, data_dir).stacked(*LINK_KEYS))
    return counts.join(
        evaluate_link_keys(read_table(spark, data_dir, "row_reviews")), "link_key"
    )


def _iter_match_groups(keyed: DataFrame, row_count: int) -> Iterator[DataFrame]:
    """Yield DataFrames that together contain the groups of rows matching on one, two or all three keys.

    Rows partitioned by one key can be grouped by that key and any remaining keys without another shuffle. A hot key
    would skew a single partition, so its rows are aggregated map-side and shuffled by the full grouping key instead.
    """
    spark = keyed.sparkSession
    for index, key in enumerate(_GROUPING_ORDER):
        remaining_keys = _GROUPING_ORDER[index + 1 :]
        df = keyed.where(isnotnull(key)).select(
            key, *remaining_keys, "serial", "row_keys"
        )
        if remaining_keys:
            if hot_keys := find_hot_keys({"rows": df}, col(key)):
                yield _group_by_key_subsets(
                    df.where(hot_keys.matches()), key, remaining_keys
                )
                df = df.where(~hot_keys.matches())
            # AQE sizes partitions by input size and does not account for each row being exploded into several groups.
            num_partitions = math.ceil(
                row_count * 2 ** len(remaining_keys) / EXPANDING_ROWS.of(spark)
            )
            df = df.repartition(
                max(spark.sparkContext.defaultParallelism, num_partitions), key
            )
        yield _group_by_key_subsets(df, key, remaining_keys)


def _group_by_key_subsets(
    df: DataFrame, key: str, remaining_keys: Sequence[str]
) -> DataFrame:
    """Count rows per group for each grouping set (``keys``) made of ``key`` and a subset of ``remaining_keys``.

    Singleton groups are kept only when grouping by ``key`` alone. For these, ``only_row`` holds the row ID and
    ``row_keys`` holds the row's number of non-null keys.
    """

    def build_grouping_struct(keys: tuple[str, ...]) -> Column:
        values = {
            column: col(column) if column in keys else lit(None).cast("string")
            for column in remaining_keys
        }
        return record(chosen=lit(1 + len(keys)), **values)

    columns = (key, *remaining_keys)
    subsets = (
        subset
        for size in range(len(columns))
        for subset in combinations(remaining_keys, size)
    )
    exploded = df.select(
        key, "serial", "row_keys", explode_records(map(build_grouping_struct, subsets))
    )
    # Using only numeric aggregates lets Spark use hash aggregation and avoid a sort.
    agg_exprs = sql(
        "count(*) AS rows", "max(serial) AS serial", "max(row_keys) AS row_keys"
    )
    groups = (
        exploded.where(_count_non_null_keys(columns) == col("chosen"))
        .groupBy(*columns)
        .agg(*agg_exprs)
    )
    keys = array_compact(
        array(*(when(isnotnull(column), column) for column in columns))
    ).alias("keys")
    singleton_row_id = expr("IF(rows = 1, serial, NULL) AS only_row")
    return groups.where(
        (col("rows") > 1) | (_count_non_null_keys(columns) == 1)
    ).select(keys, "rows", singleton_row_id, "row_keys")


def _count_non_null_keys(keys: Sequence[str]) -> Column:
    """Count the non-null key columns in each row."""
    return expr(" + ".join(f"int({key} IS NOT NULL)" for key in keys))
