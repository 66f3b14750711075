"""Calibrate a cutoff per stratum with a statistical guarantee on the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). Candidate cutoffs are fixed in advance and tested from most to
least lenient, each with an exact binomial test on the good documents of a labelled holdout set, until one fails.
Fixed-sequence testing needs no correction within a stratum; a Bonferroni correction is applied across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, size
from pyspark.sql.types import StructType

from firmweave.workspace import ship_library, stage

_CALIBRATION_SCHEMA = "cutoff double, good long, good_rejected long, bad long, bad_rejected long, risk_bound double"
_BISECTION_ITERATIONS = 40


@dataclass(frozen=True)
class RiskGuarantee:
    """Guarantee that, at the given ``confidence``, no stratum's false rejection rate exceeds ``max_false_rejection``.

    Assumes that each stratum's labelled good documents are an independent sample of all its good documents.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "The false rejection rate and the confidence must lie between 0 and 1."
            )


def calibrate(
    holdout_df: DataFrame,
    cutoffs: Sequence[float],
    guarantee: RiskGuarantee,
    preferred: float,
) -> DataFrame:
    """Select one of the ``cutoffs`` for each stratum, using all rows of a labelled holdout set.

    A document is rejected if its ``severity`` exceeds the cutoff. The guarantee holds simultaneously for all cutoffs
    that pass their test, so the one with the fewest holdout errors is selected, with ties broken by distance to
    ``preferred``. If none passes, the cutoff is null and nothing should be rejected.

    Args:
        holdout_df: One row per document with a nullable ``stratum``, a ``severity`` and an ``is_good`` label.

    Returns:
        One row per ``stratum`` with its ``cutoff``; the ``good``, ``bad``, ``good_rejected`` and ``bad_rejected``
        document counts; and ``risk_bound``, the exact upper confidence bound on its false rejection rate.
    """
    ship_library(holdout_df.sparkSession)
    cutoffs_desc = np.array(sorted(set(cutoffs), reverse=True), float)
    # Aggregate by the number of cutoffs passed, which reduces a stratum of any size to a few rows.
    num_passed = size(
        F.filter(lit(cutoffs_desc.tolist()), lambda cutoff: F.col("severity") <= cutoff)
    )
    counts_df = holdout_df.groupBy("stratum", num_passed.alias("passed")).agg(
        count_if("is_good").alias("good"), count_if(~F.col("is_good")).alias("bad")
    )
    counts_df = stage(counts_df, "holdout")
    alpha = (1 - guarantee.confidence) / max(
        1, counts_df.select("stratum").distinct().count()
    )

    def select_cutoff(key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        good, bad = (
            np.bincount(histogram.passed, histogram[col], len(cutoffs_desc) + 1)
            for col in ("good", "bad")
        )
        (*good_rejected, num_good), (*bad_rejected, num_bad) = good.cumsum().astype(
            int
        ), bad.cumsum().astype(int)
        p_values = binomial_cdf(num_good, guarantee.max_false_rejection)[good_rejected]
        valid_indices = np.flatnonzero(np.logical_and.accumulate(p_values <= alpha))
        if not len(valid_indices):
            return pd.DataFrame([(*key, None, num_good, 0, num_bad, 0, 0.0)])
        best = min(
            valid_indices,
            key=lambda i: (
                good_rejected[i] - bad_rejected[i],
                abs(cutoffs_desc[i] - preferred),
            ),
        )
        risk_bound = clopper_pearson_upper_bound(good_rejected[best], num_good, alpha)
        result = (
            cutoffs_desc[best],
            num_good,
            good_rejected[best],
            num_bad,
            bad_rejected[best],
            risk_bound,
        )
        return pd.DataFrame([(*key, *result)])

    schema = StructType(
        [counts_df.schema["stratum"], *StructType.fromDDL(_CALIBRATION_SCHEMA)]
    )
    return counts_df.groupBy("stratum").applyInPandas(select_cutoff, schema)


def binomial_cdf(
    trials: int, probability: float, max_successes: int | None = None
) -> np.ndarray:
    """Return the binomial CDF for 0 through ``max_successes`` successes, which defaults to ``trials``."""
    successes = np.arange(1, (trials if max_successes is None else max_successes) + 1)
    log_ratios = (
        np.log((trials - successes + 1) / successes)
        + np.log(probability)
        - np.log1p(-probability)
    )
    log_pmf = trials * np.log1p(-probability) + np.concatenate(
        ([0], np.cumsum(log_ratios))
    )
    return np.exp(np.logaddexp.accumulate(log_pmf))


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the probability at which the CDF at ``successes`` equals ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if binomial_cdf(trials, mid, successes)[-1] > alpha
            else (low, mid)
        )
    return high
