"""Tests that linking and skew-aware joins match plain joins and keep partitions balanced under key skew."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct, to_json

from firmweave import sizing
from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.linking import link, filter_unique_keys
from firmweave.operators.skew import (
    SALT_COLUMN,
    HotKey,
    HotKeys,
    skew_aware_join,
    find_hot_keys,
    look_up,
    with_group_aggregates,
    explode_salts,
)
from firmweave.workspace import stage
from tests.conftest import new_session
from tests.tables import to_multiset


def reference_link(tables: dict[str, list[tuple]], ambiguous: str | None) -> Counter:
    entities = Counter()
    for key in {key for rows in tables.values() for key, _ in rows} - {None}:
        values = {
            name: [value for row_key, value in rows if row_key == key]
            for name, rows in tables.items()
        }
        if len(values.get(ambiguous, ())) > 1:
            for value in values.pop(ambiguous):
                entities[
                    key,
                    True,
                    *(value if name == ambiguous else None for name in tables),
                ] += 1
        if any(values.values()):
            entities.update(
                (key, False, *row)
                for row in product(*(values.get(name) or [None] for name in tables))
            )
    return entities


@pytest.mark.parametrize(
    ("names", "ambiguous"), [("ab", "b"), ("abc", "b"), ("abcd", "a"), ("abc", None)]
)
def test_link_produces_all_row_combinations_per_key(any_spark, names, ambiguous):
    rng = random.Random(0)
    rows_by_table = {name: [(None, 0)] for name in names}
    for key, counts in enumerate(product([0, 1, 2], repeat=len(names))):
        for name, count in zip(names, counts):
            rows_by_table[name] += [(key, rng.randrange(2)) for _ in range(count)]
    for key, (hot_table, other_row_count) in enumerate(product(names, [0, 1, 2]), 1000):
        for name in names:
            rows_by_table[name] += [
                (key, rng.randrange(9))
                for _ in range(60 if name == hot_table else other_row_count)
            ]

    tables = {
        name: create_local_dataframe(any_spark, rows, "k int, v int")
        for name, rows in rows_by_table.items()
    }
    columns = ("k", "set_aside", *(f"{name}_v" for name in names))
    expected = reference_link(rows_by_table, ambiguous)
    assert to_multiset(link(tables, "k", ambiguous), *columns) == expected

    filtered_df = link(
        tables, "k", ambiguous, admit=col("k") % 5 > 0, keep_set_aside=False
    )
    assert to_multiset(filtered_df, *columns) == {
        entity: n for entity, n in expected.items() if entity[0] % 5 and not entity[1]
    }


def test_link_marks_row_with_null_values_as_present(spark):
    null_values_df, empty_df = (
        create_local_dataframe(spark, rows, "k int, v int")
        for rows in ([(1, None)], [])
    )
    assert to_multiset(
        link({"a": null_values_df, "b": empty_df}, "k"), "in_a", "in_b"
    ) == {(True, False): 1}


def test_link_requires_at_least_two_tables(spark):
    with pytest.raises(ValueError, match="two tables"):
        link({"a": spark.range(1)}, "id")


def test_filter_unique_keys_drops_all_rows_with_duplicate_keys(spark):
    df = create_local_dataframe(
        spark, [(1, "a"), (1, "a"), (2, None), (None, "b")], "k int, v string"
    )
    assert to_multiset(filter_unique_keys(df, "k")) == {(2, None): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_matches_plain_join(any_spark, how):
    keys = (
        [(1, "a")] * 40 + [(2, "a")] * 40 + [(None, "a")] * 40 + [(1, "b"), (3, None)]
    )
    df = create_local_dataframe(any_spark, keys, "k int, j string")
    lookup_df = create_local_dataframe(
        any_spark,
        [(1, "a", 1), (1, "b", 2), (None, "a", 3), (4, "a", 4)],
        "k bigint, j string, v int",
    )
    assert to_multiset(look_up(df, lookup_df, ["k", "j"], how)) == to_multiset(
        df.join(lookup_df, ["k", "j"], how)
    )


def test_skew_aware_join_matches_plain_join(any_spark):
    left_df = create_local_dataframe(
        any_spark, enumerate([1] * 50 + [2] * 3 + [3] * 20), "a int, k int"
    )
    right_df = create_local_dataframe(
        any_spark, [(1, 0)] * 2 + [(2, 0)] * 50 + [(3, 0)] * 20, "k int, b int"
    )
    assert to_multiset(skew_aware_join(left_df, right_df, ["k"])) == to_multiset(
        left_df.join(right_df, "k")
    )


def test_salting_is_deterministic_across_task_retries(spark):
    hot_keys = HotKeys(col("k"), [HotKey(value=1, table="rows", salts=8)])
    rows = [
        (k, a, b) for k in (1, 2) for a, b in product([None, "", "x", "null"], repeat=2)
    ] * 5

    def salt_reordered_rows(order_seed: int) -> DataFrame:
        """Salt randomly ordered rows, since a task retried after executor loss may read them in a different order."""
        reordered_df = create_local_dataframe(
            spark,
            random.Random(order_seed).sample(rows, len(rows)),
            "k int, a string, b string",
        )
        return explode_salts(
            hot_keys.in_fixed_order(reordered_df.coalesce(1), "rows"),
            hot_keys.salts("rows"),
        )

    assert to_multiset(salt_reordered_rows(1)) == to_multiset(salt_reordered_rows(2))
    assert len(to_multiset(salt_reordered_rows(1).where("k = 1"), SALT_COLUMN)) == 8


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows are identical.

    Its session disables automatic broadcast joins and AQE, so the 24 shuffle partitions are not coalesced.
    """
    settings = {
        sizing.SMALL_INPUT_BYTES.setting: 0,
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 24,
    }
    return (
        new_session(spark, settings)
        .range(0, 240_000, 1, 2)
        .selectExpr("IF(id % 3 = 0, 0, id) AS k", "'x' AS v")
    )


def max_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    Rows are counted as whole structs so the optimiser cannot prune the work under test.
    """
    serialized_df = df.select(
        spark_partition_id().alias("task"), to_json(struct("*")).alias("row")
    )
    partition_sizes = [
        count
        for _, count in serialized_df.groupBy("task").agg(F.count("row")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_find_hot_keys_returns_only_skewed_key(skewed):
    assert [
        hot_key.value for hot_key in find_hot_keys({"rows": skewed}, col("k")).found
    ] == [0]


@pytest.mark.parametrize(
    "operation",
    [
        lambda df, keys_df: link(
            {"a": keys_df, "b": df, "c": keys_df}, "k", ambiguous="b"
        ),
        lambda df, keys_df: link(
            {"a": df, "b": keys_df, "c": keys_df}, "k", ambiguous="b"
        ),
        lambda df, keys_df: link(
            {"a": keys_df, "b": keys_df, "c": df}, "k", ambiguous="b"
        ),
        lambda df, keys_df: look_up(df, keys_df, ["k"]),
        lambda df, keys_df: skew_aware_join(keys_df, df, ["k"]),
        lambda df, keys_df: with_group_aggregates(df, ["k"], size=F.count("*")),
    ],
    ids=[
        "shared key",
        "hot in first table",
        "hot in last table",
        "look-up",
        "join",
        "group totals",
    ],
)
def test_hot_key_is_spread_across_partitions(skewed, operation):
    keys_df = skewed.sparkSession.range(1000).selectExpr("id AS k", "id AS w")
    assert max_task_share(skewed.repartition("k")) > 0.33
    assert max_task_share(operation(skewed, keys_df)) < 0.1


@pytest.mark.parametrize(
    "operation",
    [
        lambda df, keys_df: link({"a": df, "b": keys_df, "c": df}, "k", ambiguous="b"),
        lambda df, keys_df: link({"a": keys_df, "b": df, "c": df}, "k"),
        lambda df, keys_df: skew_aware_join(df, df.toDF("k", "w"), ["k"]),
    ],
    ids=["link beside a shared key", "plain link", "join"],
)
def test_key_skewed_only_by_join_fanout_is_salted_by_default(spark, operation):
    df = stage(
        spark.range(0, 4000, 1, 1).selectExpr(
            "IF(id < 3000, 'none', string(id)) AS k", "id AS v"
        ),
        "rows",
    )
    by_partition = operation(df, df.where("v >= 2999")).groupBy(spark_partition_id())
    partition_sizes = [
        count
        for _, count, _ in by_partition.agg(F.count("*"), F.max(F.hash("*"))).collect()
    ]
    assert sum(partition_sizes) == 3000 * 3000 + 1000
    assert max(partition_sizes) < sum(partition_sizes) / 4
