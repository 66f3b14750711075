"""A naive Bayes classifier that stores its model as a table, so it scales to any number of features and labels.

With smoothing towards the label priors, a feature adds ``ln(1 + count / (smoothing * prior))`` to the score of each
label it co-occurred with and nothing to any other. Only those feature-label pairs are stored and joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from firmweave.operators.frames import sql, union_all
from firmweave.operators.skew import skew_aware_join, look_up, with_group_aggregates
from firmweave.sizing import BROADCAST_BYTES
from firmweave.workspace import stage, stage_unless_small, store

# The bias feature is added to every example, so its counts equal the label counts.
_BIAS_FEATURE = "''"
_FEATURES_WITH_BIAS = f"array_union(array({_BIAS_FEATURE}), features)"
_EVIDENCE_STRUCT = "struct(label, share, weight)"
# Pseudo-count added to each feature, distributed across labels according to their priors.
_SMOOTHING = 1.0
# Drop a feature if the KL divergence of its label distribution from the priors is below this value, in nats. This
# removes stop words, which only add noise and would fan out to every label in every join.
_MIN_DIVERGENCE = 0.5
# Weights are integers in thousandths of a nat, so their sums do not depend on the order of addition.
_UNITS_PER_NAT = 1000
# Estimated broadcast size of one weight row, excluding its feature and label strings.
_BYTES_PER_WEIGHT = 128
# Target number of (item, label) scores per task, assuming every item has the feature with the most labels.
_SCORES_PER_TASK = 500_000


@dataclass(frozen=True)
class NaiveBayesModel:
    """A model backed by a table of ``feature``, ``label``, the label's prior (``share``) and the pair's ``weight``."""

    weights: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> NaiveBayesModel:
        """Train on examples with a ``label`` and an array of distinct ``features``, and write the model to ``path``."""
        counts = stage(
            _explode_features(examples, "label").groupBy("feature", "label").count(),
            "feature-counts",
        )
        return cls(
            store(
                _compute_informative_weights(
                    look_up(counts, _compute_label_priors(counts), ["label"])
                ),
                path,
            )
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Predict a ``label`` and its ``confidence`` for each distinct ``id`` from its array of ``features``.

        Items with no informative features get the most frequent label. The result is empty if the model has no labels.
        """
        scores = (
            _join_feature_weights(items, self.weights)
            .groupBy("id", "label", "share")
            .agg(expr(f"ln(share) + sum(weight) / {_UNITS_PER_NAT} AS score"))
        )
        scores_with_best = scores.selectExpr(
            "*", "min(struct(-score AS cost, label)) OVER (PARTITION BY id) AS best"
        )
        # Labels with no matching feature contribute only their prior.
        normaliser_sql = (
            "sum(exp(score + cost)) + greatest(1 - sum(share), 0) * exp(cost)"
        )
        grouped_scores = scores_with_best.select(
            "id", "score", "share", "best.*"
        ).groupBy("id", "label", "cost")
        return grouped_scores.agg(
            *sql(f"round(1 / ({normaliser_sql}), 6) AS confidence")
        ).drop("cost")


def _join_feature_weights(items: DataFrame, weights: DataFrame) -> DataFrame:
    """Join each item's features to their ``label``, ``share`` and ``weight``, partitioned by ``id``.

    Nearly all joined rows come from a few common features, which co-occur with more labels as the training set grows.
    Their weights are broadcast and joined in the task that scores the item, so only the remaining matches are shuffled.
    """
    common_features, max_labels = _select_broadcast_features(weights)
    common_weights = stage_unless_small(
        weights.join(broadcast(common_features), "feature", "left_semi"),
        "common-weights",
    )
    rare_item_features, rare_weights = (
        df.join(broadcast(common_features), "feature", "left_anti")
        for df in (_explode_features(items, "id"), weights)
    )
    rare_evidence = skew_aware_join(
        rare_item_features, rare_weights, ["feature"]
    ).selectExpr("id", f"{_EVIDENCE_STRUCT} AS rare")

    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(items.count() * max_labels / _SCORES_PER_TASK)
    )
    partitioned = union_all(
        [items.selectExpr("id", f"{_FEATURES_WITH_BIAS} AS features"), rare_evidence]
    ).repartition(num_partitions, "id")
    exploded = partitioned.selectExpr(
        "id", "rare", "explode_outer(features) AS feature"
    )
    joined = exploded.join(
        broadcast(
            common_weights.selectExpr("feature", f"{_EVIDENCE_STRUCT} AS common")
        ),
        "feature",
        "left",
    )
    evidence = joined.selectExpr("id", "coalesce(rare, common) AS evidence")
    return evidence.where("evidence IS NOT NULL").select("id", "evidence.*")


def _select_broadcast_features(weights: DataFrame) -> tuple[DataFrame, int]:
    """Return the features with the most labels that fit the broadcast limit, and the maximum labels per feature."""
    size_sql = f"sum(octet_length(feature) + octet_length(string(label)) + {_BYTES_PER_WEIGHT}) AS bytes"
    feature_sizes = weights.groupBy("feature").agg(*sql("count(*) AS labels", size_sql))
    feature_sizes = stage(
        feature_sizes.where(f"labels > 1 OR feature = {_BIAS_FEATURE}"), "feature-sizes"
    )
    # Safe to collect: there are fewer than sqrt(2 * number of weights) distinct label counts.
    histogram = sorted(
        feature_sizes.groupBy("labels").agg(F.sum("bytes").alias("bytes")).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(row.bytes for row in histogram)
    broadcast_limit = BROADCAST_BYTES.of(weights.sparkSession)
    label_cutoff = next(
        (
            row.labels
            for row, total in zip(histogram, cumulative_bytes)
            if total > broadcast_limit
        ),
        0,
    )
    common_features = feature_sizes.where(
        f"labels > {label_cutoff} OR feature = {_BIAS_FEATURE}"
    ).select("feature")
    return common_features, max((row.labels for row in histogram), default=0)


def _explode_features(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(column, f"explode({_FEATURES_WITH_BIAS}) AS feature")


def _compute_label_priors(counts: DataFrame) -> DataFrame:
    """Return each ``label`` with its prior probability (``share``)."""
    label_counts = with_group_aggregates(
        counts.where(f"feature = {_BIAS_FEATURE}"), ["feature"], total=F.sum("count")
    )
    return stage_unless_small(
        label_counts.selectExpr("label", "count / total AS share"), "label-shares"
    )


def _compute_informative_weights(counts: DataFrame) -> DataFrame:
    """Compute feature-label weights for the informative features, and keep the most frequent label as a default."""
    counts_with_stats = with_group_aggregates(
        counts,
        ["feature"],
        total=F.sum("count"),
        information=expr("sum(count * ln(count / share))"),
        likeliest=expr("min(struct(-count, label))"),
    )
    is_informative = f"information / total - ln(total) >= {_MIN_DIVERGENCE}"
    is_default = f"feature = {_BIAS_FEATURE} AND label = likeliest.label"
    weight_sql = f"bigint({_UNITS_PER_NAT} * ln(1 + count / ({_SMOOTHING} * share)))"
    return counts_with_stats.where(f"{is_informative} OR {is_default}").selectExpr(
        "feature",
        "label",
        "share",
        f"IF(feature = {_BIAS_FEATURE}, 0, {weight_sql}) AS weight",
    )
