"""Tests that broadcast decisions use the uncompressed data size rather than the file size."""

import pytest

from firmweave import sizing
from firmweave.operators.skew import look_up
from firmweave.workspace import stage
from tests.conftest import new_session

SETTINGS = {sizing.BROADCAST_BYTES.setting: 200_000}


def is_broadcast(session, lookup_df) -> bool:
    """Return whether looking up every key in `lookup_df` uses a broadcast hash join.

    The left side is deliberately too large for Spark to broadcast instead.
    """
    joined_df = look_up(session.range(2_000_000), lookup_df, ["id"], "inner")
    assert len(joined_df.collect()) == lookup_df.count()
    return (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("rows", "width", "expected"), [(0, 1, True), (1000, 10, True), (1000, 1000, False)]
)
def test_broadcast_decision_uses_uncompressed_size(spark, rows, width, expected):
    session = new_session(spark, SETTINGS)
    lookup_df = stage(
        session.range(rows).selectExpr("id", f"repeat('x', {width}) AS text"), "table"
    )
    assert sizing.input_bytes(lookup_df) < sizing.BROADCAST_BYTES.of(session)
    assert is_broadcast(session, lookup_df) == expected


def test_broadcast_decision_uses_size_after_explode(spark):
    session = new_session(spark, SETTINGS)
    range_starts_df = stage(session.range(0, 50_000, 1000), "starts")
    assert is_broadcast(session, range_starts_df)
    assert not is_broadcast(
        session, range_starts_df.selectExpr("explode(sequence(id, id + 999)) AS id")
    )
