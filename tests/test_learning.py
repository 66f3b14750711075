"""Tests for the ML jobs: model quality on holdout data and absence of label leakage."""

from collections.abc import Callable
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from firmweave.learning.category_fill import learned_category_fill
from firmweave.learning.domain_kind import learned_domain_kind
from firmweave.learning.match_weights import FIELDS, unsupervised_match_weights
from firmweave.learning.source_trust import fuse_by_learned_trust
from firmweave.plans.fusion import fused_companies
from firmweave.workspace import get_checkpoint_dir, stage
from tests.tables import to_multiset


@pytest.fixture
def sample(sample_dir) -> Callable[[str], list[dict]]:
    return lambda table_name: pq.read_table(
        f"{sample_dir}/{table_name}.parquet"
    ).to_pylist()


def macro_recall(label_pairs: list[tuple]) -> float:
    """Return the unweighted mean of per-class recall for (actual, predicted) label pairs."""
    classes = {actual for actual, _ in label_pairs}
    return mean(
        mean(
            predicted == actual for actual, predicted in label_pairs if actual == label
        )
        for label in classes
    )


def test_domain_classifier_is_accurate_without_holdout_leakage(
    spark, sample_dir, sample, tables, tmp_path
):
    reviews = sample("domain_reviews")
    predictions = to_multiset(learned_domain_kind(spark, sample_dir, str(tmp_path)))
    predicted_kinds = {domain: kind for domain, _, _, kind in predictions}
    holdout_reviews = [
        r for r in reviews if r["holdout"] and r["domain"] in predicted_kinds
    ]
    balanced_accuracy = macro_recall(
        [(r["kind"], predicted_kinds[r["domain"]]) for r in holdout_reviews]
    )
    assert balanced_accuracy > 0.85
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().balanced_accuracy == pytest.approx(balanced_accuracy)

    relabelled_reviews = [
        r | {"kind": "platform"} if r["holdout"] else r for r in reviews
    ]
    assert (
        to_multiset(
            learned_domain_kind(
                spark,
                tables(listing=sample("listing"), domain_reviews=relabelled_reviews),
            )
        )
        == predictions
    )


def test_category_fill_predicts_from_text_only(
    spark, sample_dir, sample, tables, tmp_path
):
    predictions_df = learned_category_fill(spark, sample_dir, str(tmp_path))
    rows = predictions_df.collect()
    true_labels = [
        {label.strip(" \t").lower() for label in (row.categories or "").split("|")}
        - {""}
        for row in rows
    ]
    hit_rate = mean(
        row.predicted_category in labels
        for row, labels in zip(rows, true_labels)
        if labels
    )
    assert len(rows) == len(sample("social"))
    assert hit_rate > 0.6
    assert all(0 < row.confidence <= 1 for row in rows)
    assert spark.read.parquet(f"{tmp_path}/quality").first().hit_rate == pytest.approx(
        hit_rate
    )

    relabelled_dir = tables(
        listing=sample("listing"),
        social=[page | {"categories": "x"} for page in sample("social")],
    )
    compared_columns = ("domain", "name", "predicted_category")
    assert to_multiset(
        learned_category_fill(spark, relabelled_dir), *compared_columns
    ) == to_multiset(predictions_df, *compared_columns)


def test_category_fill_handles_missing_features_or_training_data(any_spark, tables):
    data_dir = tables(
        social=[{"name": "Elm Bakery"}, {}, {}],
        listing=[{"name": "Bakery", "category": " "}],
    )
    assert to_multiset(
        learned_category_fill(any_spark, data_dir), "predicted_category", "confidence"
    ) == {(None, None): 3}
    tables(
        listing=[{"name": "Oak Bakery", "category": " Bread"}] * 2
        + [{"text": "tyres", "category": "Cars"}] * 5
    )
    assert to_multiset(
        learned_category_fill(any_spark, data_dir), "name", "predicted_category"
    ) == {
        ("Elm Bakery", "bread"): 1,
        (None, "cars"): 2,
    }


def test_fitted_match_weights_are_stored(spark, sample_dir, tmp_path):
    unsupervised_match_weights(spark, sample_dir, str(tmp_path))
    weights = spark.read.parquet(f"{tmp_path}/model").collect()
    assert tuple(row.field for row in weights) == FIELDS
    assert all(0 < row.u < row.m < 1 and 0.2 < row.match_share < 0.6 for row in weights)


def test_conflicts_resolve_to_most_reliable_source(spark, tables):
    domains = [f"firm{i}.test" for i in range(5)]
    data_dir = tables(
        social=[
            {"domain": domain, "name": "Wrong"} for domain in [*domains, "open.test"]
        ],
        listing=[{"domain": domain, "name": "Right"} for domain in domains],
        website=[
            {"root_domain": domain, "site_name": "Right"}
            for domain in [*domains, "open.test"]
        ],
    )
    assert to_multiset(fused_companies(spark, data_dir), "name") == {
        ("Right",): 5,
        ("Wrong",): 1,
    }
    assert to_multiset(fuse_by_learned_trust(spark, data_dir), "name") == {
        ("Right",): 6
    }


def make_shared_phone_rows(size: int) -> dict[str, list[dict]]:
    """Generate `size` chain branches sharing a phone number and `size` shops sharing a placeholder number.

    Each appears in both the listing and social sources. The chain also gets `size` website rows.
    """
    branch = {"name": "Zandor Tyres", "phone": "+280 555 020202"}
    businesses = [
        branch | {"address": f"{n} Mill St, {n:05} Town{'abcdefg'[n % 7]}"}
        for n in range(1, size + 1)
    ]
    businesses += [
        {"name": f"Shop{n}", "phone": "123456789", "address": f"{n} Oak Rd, 00123 Elm"}
        for n in range(size)
    ]
    websites = [
        {
            "root_domain": f"{n}.test",
            "site_name": branch["name"],
            "phone": branch["phone"],
        }
        for n in range(size)
    ]
    return {
        "listing": [business | {"category": "Shop"} for business in businesses],
        "social": businesses,
        "website": websites,
    }
