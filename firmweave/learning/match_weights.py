"""Unsupervised estimation of per-field match weights for record linkage.

Implements the Fellegi-Sunter model, fitted by expectation maximisation (EM). On each of four fields a pair
agrees, disagrees or cannot be compared, so a single scan aggregates any number of pairs into counts of at most
81 agreement patterns. The EM iterations run on those counts alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract

from firmweave.functions.keys import category_keys, name_key, phone_key
from firmweave.functions.similarity import keys_agree
from firmweave.operators.frames import alias_columns, create_local_dataframe
from firmweave.sources.tables import read_table
from firmweave.workspace import new_temp_path, stage_unless_small, store

FIELDS = ("name", "category", "phone", "address")
ITERATIONS = 20


@dataclass(frozen=True)
class MatchWeights:
    """The match prior (``share``) and per-field agreement probabilities for matches (``m``) and non-matches (``u``)."""

    share: float = 0.1
    m: tuple[float, ...] = (0.9,) * len(FIELDS)
    u: tuple[float, ...] = (0.1,) * len(FIELDS)

    @classmethod
    def fit(cls, agreements: DataFrame, iterations: int = ITERATIONS) -> MatchWeights:
        """Fit the weights to a DataFrame with a nullable boolean column for each of the ``FIELDS``."""
        pattern_counts = np.array(
            agreements.groupBy(*FIELDS).count().collect(), dtype=float
        )
        weights = cls()
        for _ in range(iterations if len(pattern_counts) else 0):
            weights = weights._improved(
                outcomes=pattern_counts[:, :-1], counts=pattern_counts[:, -1]
            )
        return weights

    def probability(self) -> Column:
        """Return the posterior probability that a pair is a match, given its field agreements."""

        def joint_probability_sql(
            prior: float, agreement_probs: tuple[float, ...]
        ) -> str:
            factors = (
                f"CASE WHEN {field} THEN {prob!r}D WHEN NOT {field} THEN {1 - prob!r}D ELSE 1 END"
                for field, prob in zip(FIELDS, agreement_probs)
            )
            return " * ".join([f"{prior!r}D", *factors])

        match_sql = joint_probability_sql(self.share, self.m)
        non_match_sql = joint_probability_sql(1 - self.share, self.u)
        return expr(f"{match_sql} / ({match_sql} + {non_match_sql})")

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the weights as a DataFrame with one row per field."""
        rows = [
            (field, self.share, m, u) for field, m, u in zip(FIELDS, self.m, self.u)
        ]
        return create_local_dataframe(
            spark, rows, "field string, match_share double, m double, u double"
        ).coalesce(1)

    def _improved(self, outcomes: np.ndarray, counts: np.ndarray) -> MatchWeights:
        """Run one EM iteration. An outcome is 1 for agreement, 0 for disagreement and NaN if not comparable."""
        agrees = outcomes == 1
        is_compared = ~np.isnan(outcomes)

        def likelihood(agreement_probs: tuple[float, ...]) -> np.ndarray:
            return np.where(
                agrees, agreement_probs, 1 - np.array(agreement_probs)
            ).prod(axis=1, where=is_compared)

        def estimate_smoothed_probs(pair_counts: np.ndarray) -> tuple[float, ...]:
            return tuple(
                ((1 + pair_counts @ agrees) / (2 + pair_counts @ is_compared)).tolist()
            )

        match_joint = self.share * likelihood(self.m)
        non_match_joint = (1 - self.share) * likelihood(self.u)
        expected_matches = counts * match_joint / (match_joint + non_match_joint)
        prior = float(expected_matches.sum() / counts.sum())
        return MatchWeights(
            prior,
            estimate_smoothed_probs(expected_matches),
            estimate_smoothed_probs(counts - expected_matches),
        )


def compute_field_agreements(reviews: DataFrame) -> DataFrame:
    """Return a boolean agreement column per field for each ``review_id``, null where either side has no match key."""
    sides = ("social", "listing")
    keyed_reviews = reviews.withColumns(
        {
            "a": category_keys("social_categories"),
            "b": category_keys("listing_category"),
        }
    )
    agreement_cols = alias_columns(
        name=keys_agree(*(name_key(col(f"{side}_name")) for side in sides)),
        category=expr("IF(size(a) > 0 AND size(b) > 0, arrays_overlap(a, b), NULL)"),
        phone=keys_agree(*(phone_key(f"{side}_phone") for side in sides)),
        address=keys_agree(
            *(regexp_extract(f"{side}_address", r"\d+", 0) for side in sides)
        ),
    )
    return keyed_reviews.select("review_id", *agreement_cols)


def unsupervised_match_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a match probability for every pair from its field agreements, without using the review labels."""
    agreements = stage_unless_small(
        compute_field_agreements(read_table(spark, data_dir, "pair_reviews")),
        "agreements",
    )
    weights = MatchWeights.fit(agreements)
    store(
        weights.table(spark),
        f"{output_dir or new_temp_path(spark, 'match-weights')}/model",
    )
    return agreements.select(
        "review_id", weights.probability().alias("match_probability")
    )
