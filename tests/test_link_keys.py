"""Tests for how link counting is distributed across tasks."""

from itertools import combinations, product

import pytest

from firmweave import sizing
from firmweave.operators.frames import create_local_dataframe
from firmweave.plans.link_keys import count_links
from tests.conftest import new_session
from tests.metrics import counted_shuffles, measured_tasks
from tests.tables import to_multiset


def test_aggregation_state_per_task_is_bounded(spark):
    session = new_session(spark, {"spark.firmweave.expandingRows": 250})
    key_exprs = (
        "concat('firm', id DIV 2, '.test') AS domain",
        "string(id DIV 3) AS phone",
        "concat('n', id DIV 6) AS name",
    )
    with measured_tasks(session) as tasks:
        counts = to_multiset(
            count_links(session.range(0, 6000, 1, 8).selectExpr(*key_exprs))
        )
    expected_pair_counts = {
        "domain": 3000,
        "phone": 6000,
        "name": 15_000,
        "any": 15_000,
    }
    assert counts == {
        (key, count, 6000): 1 for key, count in expected_pair_counts.items()
    }
    aggregation_tasks = (task for task in tasks if task["Peak Execution Memory"])
    assert (
        max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in aggregation_tasks
        )
        < 1.5 * 7 * 250
    )


def test_rows_are_shuffled_once_per_key(spark):
    session = new_session(spark, {sizing.SMALL_INPUT_BYTES.setting: 0})
    shuffle_counts = []
    key_exprs = (
        "concat('firm', id % 3000, '.test') AS domain",
        "string(id % 2000) AS phone",
        "string(id % 1500) AS name",
    )
    with counted_shuffles(session, shuffle_counts):
        counts = to_multiset(
            count_links(session.range(0, 6000, 1, 8).selectExpr(*key_exprs)),
            "link_key",
            "pairs",
        )
    assert set(counts) == {
        ("domain", 3000),
        ("phone", 6000),
        ("name", 9000),
        ("any", 15_000),
    }
    assert shuffle_counts[0] < 3.2 * 6000


@pytest.mark.parametrize("hot_key", ["domain", "phone", "name"])
def test_hot_key_rows_are_not_shuffled_to_single_task(spark, hot_key):
    settings = {sizing.SMALL_INPUT_BYTES.setting: 0, sizing.HOT_KEY_ROWS.setting: 200}
    session = new_session(
        spark, settings | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    key_exprs = dict.fromkeys(("domain", "phone", "name"), "string(id DIV 2)") | {
        hot_key: "'1'"
    }
    df = session.range(0, 6000, 1, 8).selectExpr(
        *(f"{expr} AS {key}" for key, expr in key_exprs.items())
    )
    with measured_tasks(session) as tasks:
        assert ("any", 6000 * 5999 // 2, 6000) in to_multiset(count_links(df))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 6000 / 2
    )


def test_counts_match_brute_force_with_nulls_and_duplicates(any_spark):
    shared_key_rows = list(
        product(["a.test", "b.test", None], ["1", "2", None], ["x", "", None])
    )
    rare_key_rows = [
        ("c.test", "3", "y"),
        ("d.test", None, None),
        (None, "4", "z"),
        ("e.test", "4", "w"),
        (None, None, "v"),
    ]
    for rows in ([*shared_key_rows, *shared_key_rows[::4], *rare_key_rows], []):
        expected = {}
        for link_key, key_indices in {
            "domain": [0],
            "phone": [1],
            "name": [2],
            "any": [0, 1, 2],
        }.items():
            pairs = combinations(enumerate(rows), 2)
            linked_pairs = [
                (i, j)
                for (i, a), (j, b) in pairs
                if any(a[idx] and a[idx] == b[idx] for idx in key_indices)
            ]
            expected[link_key, len(linked_pairs), len(set().union(*linked_pairs))] = 1
        assert (
            to_multiset(
                count_links(
                    create_local_dataframe(
                        any_spark, rows, "domain string, phone string, name string"
                    )
                )
            )
            == expected
        )
