"""Tests for the shuffle cost of naive Bayes prediction when features occur with many labels."""

import pytest

from firmweave import sizing
from firmweave.learning.naive_bayes import NaiveBayesModel
from firmweave.operators.frames import create_local_dataframe
from tests.conftest import new_session
from tests.metrics import counted_shuffles
from tests.tables import to_multiset

NUM_LABELS = 50


def make_model_with_common_word(spark) -> NaiveBayesModel:
    """Build a model where "shop" doubles the likelihood of every label, "elm" of two labels, and "oak" of one."""
    feature_label_pairs = [
        *(("shop", label_id) for label_id in range(NUM_LABELS)),
        ("elm", 7),
        ("elm", 8),
        ("oak", 8),
    ]
    weights = [
        (feature, f"label {label_id:02}", 1 / NUM_LABELS, 693)
        for feature, label_id in feature_label_pairs
    ]
    schema = "feature string, label string, share double, weight bigint"
    return NaiveBayesModel(
        create_local_dataframe(
            spark, [*weights, ("", "label 00", 1 / NUM_LABELS, 0)], schema
        )
    )


def test_predict_does_not_shuffle_items_once_per_label(spark):
    items_df = create_local_dataframe(
        spark, enumerate([["shop", "oak"]] * 1000), "id int, features array<string>"
    )
    shuffle_counts = []
    with counted_shuffles(spark, shuffle_counts):
        assert to_multiset(
            make_model_with_common_word(spark).predict(items_df), "label"
        ) == {("label 08",): 1000}
    # Expect two shuffle records per item: the item itself and the single weight of its rare feature.
    assert shuffle_counts[0] < 2.1 * 1000


@pytest.mark.parametrize(
    "room", [0, 7100, 10**6], ids=["no word fits", "one word fits", "all words fit"]
)
def test_predictions_are_independent_of_broadcast_threshold(spark, room):
    session = new_session(spark, {sizing.BROADCAST_BYTES.setting: room})
    features = [["shop", "elm", "oak"], ["elm"], ["unknown"], []]
    items_df = create_local_dataframe(
        session, enumerate(features), "id int, features array<string>"
    )
    predictions = sorted(
        make_model_with_common_word(session).predict(items_df).collect()
    )
    assert [row.label for row in predictions] == [
        "label 08",
        "label 07",
        "label 00",
        "label 00",
    ]
    assert [row.confidence for row in predictions] == pytest.approx(
        [8 / 108, 2 / 52, 1 / 50, 1 / 50], rel=1e-3
    )
