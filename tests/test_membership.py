"""Tests that filtering by key membership is exact and shuffles few non-matching rows."""

import pytest

from firmweave import sizing
from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.membership import (
    rows_with_keys,
    rows_without_keys,
    split_by_bloom_filter,
)
from tests.conftest import LARGE_DATA_SETTINGS, new_session
from tests.tables import to_multiset


@pytest.mark.parametrize("words", [1, 2**10], ids=["saturated filter", "sharp filter"])
def test_membership_filters_match_semi_and_anti_joins(spark, words):
    session = new_session(
        spark, LARGE_DATA_SETTINGS | {sizing.BLOOM_FILTER_WORDS.setting: words}
    )
    row_keys = (
        [(0, "a")] * 100
        + [(i, "a") for i in range(300)]
        + [(None, "a"), (3, None), (3, "b")]
    )
    df = create_local_dataframe(
        session,
        [(position, *key) for position, key in enumerate(row_keys)],
        "place int, k int, j string",
    )
    lookup_keys = [(i, "a") for i in range(0, 600, 3)] + [(None, "a"), (3, None)]
    keys_df = create_local_dataframe(session, lookup_keys, "k bigint, j string")
    for filter_fn, how in (
        (rows_with_keys, "left_semi"),
        (rows_without_keys, "left_anti"),
    ):
        assert to_multiset(filter_fn(df, keys_df)) == to_multiset(
            df.join(keys_df, keys_df.columns, how), *df.columns
        )


def test_bloom_filter_rejects_most_non_matching_rows_without_shuffle(spark):
    session = new_session(spark, {sizing.BLOOM_FILTER_WORDS.setting: 125})
    df = session.range(0, 100_000, 1, 3)
    keys_df = session.range(0, 100_000, 100)
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    assert to_multiset(keys_df) <= to_multiset(candidates_df)
    assert candidates_df.count() + unmatched_df.count() == df.count()
    assert candidates_df.count() < 0.06 * df.count()
    assert unmatched_df.rdd.getNumPartitions() == 3
