"""Estimate source reliability from agreement between sources alone (truth discovery).

A source's trust is the mean confidence of its votes, and a vote's confidence is the trust-weighted fraction of
voting sources that support it. Both depend only on which sources voted on an entity and which of them agreed.
Three sources give eleven such agreement patterns per field, so a single scan counts them and the iterations run
on those counts alone.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.voting import FieldRule
from firmweave.plans.evidence import get_multi_source_match_keys
from firmweave.plans.fusion import (
    fuse_entities,
    read_multi_source_entities,
    read_entities,
)
from firmweave.plans.rules import COMPANY_RULES, LOCATION, NAME, PHONE
from firmweave.sources.catalog import SOURCE_NAMES
from firmweave.workspace import stage_unless_small

ITERATIONS = 10
TRUST_WEIGHTED_RULES = (NAME, PHONE, LOCATION)
# Round trust scores to this many digits so that floating-point summation order does not break ties.
_TRUST_DIGITS = 9

# One group id per source, shared by the sources that agree with each other; None if the source did not vote.
AgreementPattern = tuple[int | None, ...]


def count_patterns(
    entities: DataFrame, rules: Sequence[FieldRule]
) -> dict[str, dict[AgreementPattern, int]]:
    """Count entities with at least two votes by field and agreement pattern. Fields must have one vote per source."""
    stack_args = ", ".join(
        f"'{rule.name}', array({', '.join(f'get({source}_{rule.name}, 0)' for source in SOURCE_NAMES)})"
        for rule in rules
    )
    pattern_counts = (
        get_multi_source_match_keys(entities, rules)
        .selectExpr(f"stack({len(rules)}, {stack_args}) AS (field, keys)")
        .where("size(array_compact(keys)) > 1")
        .selectExpr(
            "field", "transform(keys, key -> array_position(keys, key)) AS pattern"
        )
        .groupBy("field", "pattern")
        .count()
    )
    counts_by_field = defaultdict(dict)
    for field, pattern, entity_count in pattern_counts.collect():
        counts_by_field[field][tuple(pattern)] = entity_count
    return counts_by_field


def estimate_trust(
    pattern_counts: Mapping[AgreementPattern, int], iterations: int = ITERATIONS
) -> list[tuple[str, int, float]]:
    """Return (source, vote count, trust) for each source that voted. Trust is initialised to 1 and then iterated."""
    votes = [
        (
            {
                source: group_id
                for source, group_id in zip(SOURCE_NAMES, pattern)
                if group_id is not None
            },
            entity_count,
        )
        for pattern, entity_count in sorted(pattern_counts.items(), key=str)
    ]
    vote_counts = sum(
        (
            Counter(dict.fromkeys(source_groups, entity_count))
            for source_groups, entity_count in votes
        ),
        Counter(),
    )
    trust = dict.fromkeys(vote_counts, 1.0)
    for _ in range(iterations):
        confidence_sums = Counter()
        for source_groups, entity_count in votes:
            for source, group_id in source_groups.items():
                support = sum(
                    trust[other]
                    for other in source_groups
                    if source_groups[other] == group_id
                )
                confidence_sums[source] += (
                    entity_count
                    * support
                    / sum(trust[other] for other in source_groups)
                )
        trust = {
            source: min(confidence_sums[source] / vote_counts[source], 1.0)
            for source in vote_counts
        }
    return [(source, vote_counts[source], trust[source]) for source in vote_counts]


def with_learned_trust(
    rule: FieldRule, pattern_counts: Mapping[AgreementPattern, int]
) -> FieldRule:
    """Return a copy of the rule with its sources ranked by estimated trust. Ties keep the rule's existing order."""
    trust = {
        source: round(score, _TRUST_DIGITS)
        for source, _, score in estimate_trust(pattern_counts)
    }
    ranked_sources = sorted(
        rule.trust_order or rule.ballot_order, key=lambda source: -trust.get(source, 0)
    )
    return replace(rule, trust_order=tuple(ranked_sources))


def source_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's reliability for names, phones and locations, to validate the configured trust orders."""
    entities = read_multi_source_entities(
        spark, data_dir, *(rule.name for rule in TRUST_WEIGHTED_RULES)
    )
    counts_by_field = count_patterns(entities, TRUST_WEIGHTED_RULES)
    rows = [
        (field, *estimate)
        for field in counts_by_field
        for estimate in estimate_trust(counts_by_field[field])
    ]
    return create_local_dataframe(
        spark, rows, "field string, source string, ballots bigint, trust double"
    )


def fuse_by_learned_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse entities, resolving name, phone and location conflicts in favour of the most reliable source."""
    entities = stage_unless_small(read_entities(spark, data_dir), "entities")
    counts_by_field = count_patterns(entities, TRUST_WEIGHTED_RULES)
    return fuse_entities(
        entities,
        [
            with_learned_trust(rule, counts_by_field.get(rule.name, {}))
            for rule in COMPANY_RULES
        ],
    )
