"""Filter low-quality documents using heuristic rules, with thresholds calibrated per stratum on labelled data.

Each rule is a ratio with a nominal limit. A document's severity is the maximum of ratio / limit across all rules.
For each stratum, such as a language, ``risk_control`` finds a severity cutoff that bounds the false rejection rate.
A rule's effective threshold in a stratum is therefore its limit times that cutoff, and the guarantee covers all
rules jointly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, expr, lit, struct, zeroifnull

from firmweave.llm.risk_control import RiskGuarantee, calibrate
from firmweave.llm.text_measures import TEXT_METRICS, compute_text_metrics
from firmweave.operators.frames import record
from firmweave.operators.skew import look_up
from firmweave.workspace import ship_library, stage


class QualityRule(NamedTuple):
    """A quality heuristic: ``ratio`` is a SQL expression over the text metrics, and ``limit`` its nominal maximum."""

    name: str
    ratio: str
    limit: float


class ScreeningResult(NamedTuple):
    """The per-document ``verdicts`` and the per-stratum ``calibration`` used to produce them."""

    verdicts: DataFrame
    calibration: DataFrame


# The base rules reject a document regardless of its stratum and are not covered by the guarantee.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("letterless_words", "try_divide(n_letterless_words, n_words)", 0.2),
    QualityRule("capitals", "try_divide(n_capital_words, n_words)", 0.2),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10.0),
    QualityRule("echoes", "try_divide(n_echo_words, n_words)", 0.2),
    QualityRule("repeated_runs", "try_divide(n_repeat_words, n_words)", 0.2),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
)

# Candidate severity cutoffs, log-spaced from 1/16 to 16 times the nominal limits.
_CUTOFFS = [2 ** (step / 16) for step in range(-64, 65)]


def screen_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: Column,
    rules: Sequence[QualityRule] = RULES,
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> ScreeningResult:
    """Compute metrics on each full ``text``, calibrate the rules on all labelled documents and evaluate every document.

    The labels must be a holdout set that was not used to design the rules. Null labels, unmatched labels and labels
    for documents that fail the base rules are ignored. Each ``doc_id`` counts once per stratum, at its maximum
    severity, and is considered good if any of its labels is good. Null is treated as its own stratum. Strata with
    too few good labels for the guarantee use only the base rules. A severity equal to the cutoff passes.

    Every row gets a verdict, including duplicates and rows with a null id. Null and empty texts fail the base rules,
    other columns are ignored, and empty input produces no rows.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.

    Returns:
        A ``ScreeningResult`` whose verdicts contain ``doc_id``, the text metrics, ``base_failed``, ``kept``,
        ``stratum``, ``severity``, ``worst_rule`` (the rule with the highest severity) and the stratum's ``cutoff``.
    """
    ship_library(documents.sparkSession)
    metrics = documents.select(
        "doc_id",
        stratum.alias("stratum"),
        compute_text_metrics("text").alias("measures"),
    )
    severities = (
        record(severity=zeroifnull(expr(ratio)) / limit, rule=lit(name))
        for name, ratio, limit in rules
    )
    worst = array_max(array(*severities))
    scored = stage(
        metrics.select("doc_id", "stratum", "measures.*"), "measures"
    ).withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "severity": worst["severity"],
            "worst_rule": worst["rule"],
        }
    )

    doc_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bool_or(int(quality) = 1) AS is_good"))
    )
    eligible = (
        scored.where("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(F.max("severity").alias("severity"))
    )
    calibration = stage(
        calibrate(
            eligible.join(doc_labels, "doc_id"), _CUTOFFS, guarantee, preferred=1.0
        ),
        "calibration",
    )

    # Wrap the stratum in a struct to make the join null-safe.
    join_key = struct("stratum").alias("key")
    with_cutoffs = look_up(
        scored.select("*", join_key), calibration.select(join_key, "cutoff"), ["key"]
    )
    kept_sql = "NOT base_failed AND (cutoff IS NULL OR severity <= cutoff) AS kept"
    columns = [
        "doc_id",
        *TEXT_METRICS,
        "base_failed",
        kept_sql,
        "stratum",
        "severity",
        "worst_rule",
        "cutoff",
    ]
    return ScreeningResult(with_cutoffs.selectExpr(*columns), calibration)
