"""Resolve the fields of linked entities by voting across their sources.

Each source's value for a field is a *candidate*, stored in the column ``<source>_<field>``. A
*ballot* is a struct of a candidate value and its match key, and the largest group of two or more
equal keys wins. An entity has only a few ballots, so voting runs within its row and needs no shuffle.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_size,
    coalesce,
    concat,
    expr,
    length,
    lit,
    size,
    transform,
    when,
)

from firmweave.functions.arrays import let, most_frequent_duplicate
from firmweave.functions.keys import split_distinct_labels
from firmweave.functions.text import is_filled
from firmweave.operators.frames import record

# Weights of the components of an entity's quality score.
POINTS_PER_SOURCE = 10
POINTS_PER_DEFINED_CANDIDATE = 1
POINTS_PER_AGREEING_BALLOT = 2

# Up to this many ballots cannot form two groups, so any ballot with a duplicate key is in the winning group.
_FAST_PATH_MAX_BALLOTS = 3


def longest(value: Column) -> Column:
    """Prefer the longest of the agreeing values, which tends to be the most complete spelling."""
    return length(value)


def earliest(value: Column) -> Column:
    """Score all agreeing values equally, so that ballot order breaks the tie."""
    return lit(0)


def empty_text() -> Column:
    """Return the default value for a missing text field."""
    return lit("")


@dataclass(frozen=True)
class FieldRule:
    """The conflict resolution rule for one field.

    Attributes:
        ballot_order: The sources that vote. Earlier ones win all ties.
        key: Returns a value's match key. Null or empty keys are excluded from the vote.
        trust_order: Source priority when candidates conflict. Defaults to ``ballot_order``.
        prefer: Scores the agreeing values. The best one is selected in its original form.
        separator: If set, a candidate is a delimited list of labels and each label gets a ballot.
        key_context: Additional fields of the same source, passed to ``key`` after the value.
        is_defined: Returns whether a candidate is populated. Must not return null.
        empty: Builds the default value used when no candidate is defined.
    """

    name: str
    ballot_order: tuple[str, ...]
    key: Callable[..., Column]
    trust_order: tuple[str, ...] | None = None
    prefer: Callable[[Column], Column] = longest
    separator: str | None = None
    key_context: tuple[str, ...] = ()
    is_defined: Callable[[Column], Column] = is_filled
    empty: Callable[[], Column] = empty_text

    def candidate(self, source: str) -> Column:
        """Return a source's raw value for this field."""
        return F.col(f"{source}_{self.name}")

    def match_keys(self, source: str) -> Column:
        """Return an array of a source's match keys, which is empty if the source does not vote."""
        return _non_empty_keys(_build_source_ballots(self, source))

    def most_trusted(self) -> Column:
        """Return the first non-null candidate in trust order, falling back to the default value."""
        return coalesce(
            *map(self.candidate, self.trust_order or self.ballot_order), self.empty()
        )

    @property
    def defined(self) -> Column:
        """After voting: the number of populated candidates."""
        return F.col(f"{self.name}_defined")

    @property
    def similarity(self) -> Column:
        """After voting: the size of the winning group, or 0 if no two ballots agreed."""
        return F.col(f"{self.name}_similarity")

    @property
    def agreeing(self) -> Column:
        """After voting: the winning ballots in order, each with its ``source`` and ``value``, if any agreed."""
        return F.col(f"{self.name}_agreeing")

    @property
    def chosen_ballot(self) -> Column:
        """After voting: the winning ballot whose value is selected, or null if none agreed."""
        return array_max(self.agreeing)

    @property
    def chosen_source(self) -> Column:
        """After voting: the source of the selected value, or null if the default was used."""
        return F.col(f"{self.name}_source")

    @property
    def is_conflict(self) -> Column:
        """After voting: whether multiple candidates were populated and none agreed."""
        return (self.defined > 1) & (self.similarity == 0)

    @property
    def decision(self) -> Column:
        """After voting: how the field was resolved, as 'agreed', 'trusted', 'sole' or 'empty'."""
        return (
            when(self.similarity > 0, "agreed")
            .when(self.defined > 1, "trusted")
            .when(self.defined == 1, "sole")
            .otherwise("empty")
        )


def resolve_fields_by_vote(
    entities_df: DataFrame, rules: Sequence[FieldRule]
) -> DataFrame:
    """Add each rule's resolved field and the vote metadata columns that the rule's properties refer to.

    The resolved value is the preferred one in the winning group. Without a winning group, it is the most
    trusted candidate if several are defined, the first if one is, and the default value if none is.
    """
    for step in (_tally_votes, _select_winning_value):
        entities_df = entities_df.select(
            "*", *(column for rule in rules for column in step(rule))
        )
    return entities_df


def source_count(sources: Iterable[str]) -> Column:
    """Count the sources that have a row in the entity, including rows with no populated fields."""
    return expr(" + ".join(f"int(in_{source})" for source in sources))


def quality_score(sources: Iterable[str], rules: Iterable[FieldRule]) -> Column:
    """Score an entity's completeness and source agreement. Must be applied after voting."""
    terms = [f"{POINTS_PER_SOURCE} * int(in_{source})" for source in sources]
    for rule in rules:
        terms.append(f"{POINTS_PER_DEFINED_CANDIDATE} * {rule.name}_defined")
        terms.append(f"{POINTS_PER_AGREEING_BALLOT} * {rule.name}_similarity")
    return expr(" + ".join(terms))


# Both steps are cached, since a streaming query would otherwise rebuild the same expressions for every micro-batch.
@lru_cache
def _tally_votes(rule: FieldRule) -> list[Column]:
    """Count the defined candidates and find the winning group."""
    num_defined = reduce(
        operator.add,
        (rule.is_defined(rule.candidate(s)).cast("int") for s in rule.ballot_order),
    )
    return [
        num_defined.alias(f"{rule.name}_defined"),
        _winning_group(rule).alias(f"{rule.name}_agreeing"),
    ]


@lru_cache
def _select_winning_value(rule: FieldRule) -> list[Column]:
    """Select the best ballot in the winning group, with a fallback for when no ballots agree."""

    def select_fallback(get_column: Callable[[str], Column]) -> Column:
        most_trusted = coalesce(*map(get_column, rule.trust_order or rule.ballot_order))
        first_non_null = coalesce(*map(get_column, rule.ballot_order))
        return when(rule.defined > 1, most_trusted).when(
            rule.defined == 1, first_non_null
        )

    def source_name_if_present(source: str) -> Column:
        return expr(f"IF({source}_{rule.name} IS NOT NULL, '{source}', NULL)")

    value = coalesce(
        rule.chosen_ballot["value"], select_fallback(rule.candidate), rule.empty()
    )
    source = coalesce(
        rule.chosen_ballot["source"], select_fallback(source_name_if_present)
    )
    similarity = coalesce(array_size(rule.agreeing), lit(0))
    return [
        value.alias(rule.name),
        source.alias(f"{rule.name}_source"),
        similarity.alias(f"{rule.name}_similarity"),
    ]


def _winning_group(rule: FieldRule) -> Column:
    """Find the winning group, using the fast path where possible since match keys and grouping are expensive."""
    if len(rule.ballot_order) > _FAST_PATH_MAX_BALLOTS:
        return _largest_group(rule)
    if not rule.separator:
        return _winning_group_fast_path(rule)
    has_lists = reduce(
        operator.or_,
        (rule.candidate(s).contains(rule.separator) for s in rule.ballot_order),
    )
    return when(has_lists, _largest_group(rule)).otherwise(
        _winning_group_fast_path(rule)
    )


def _winning_group_fast_path(rule: FieldRule) -> Column:
    """Find the winning group among a few sources with one ballot each. No key is computed for a single candidate."""

    def filter_agreeing(ballots: Column) -> Column:
        def has_duplicate_key(ballot: Column) -> Column:
            other_keys = array_remove(ballots["key"], ballot["key"])
            return (ballot["key"] != "") & (
                size(other_keys) < len(rule.ballot_order) - 1
            )

        return F.filter(ballots, has_duplicate_key)

    candidates = {source: rule.candidate(source) for source in rule.ballot_order}
    has_multiple = (
        reduce(
            operator.add, (col.isNotNull().cast("int") for col in candidates.values())
        )
        > 1
    )
    source_ballots = (
        when(col.isNotNull(), _build_ballot(rule, source, col))
        for source, col in candidates.items()
    )
    return when(has_multiple, let(array(*source_ballots), filter_agreeing))


def _largest_group(rule: FieldRule) -> Column:
    """Find the winning group among any number of ballots."""

    def filter_winning(ballots: Column) -> Column:
        winning_key = most_frequent_duplicate(_non_empty_keys(ballots))
        return let(
            winning_key,
            lambda key: F.filter(ballots, lambda ballot: ballot["key"] == key),
        )

    return let(
        concat(*(_build_source_ballots(rule, source) for source in rule.ballot_order)),
        filter_winning,
    )


def _build_source_ballots(rule: FieldRule, source: str) -> Column:
    """Build a source's ballots in their original order, including those with an empty key."""
    candidate = rule.candidate(source)
    values = (
        split_distinct_labels(candidate, rule.separator)
        if rule.separator
        else array(candidate)
    )
    ballots = transform(
        values, lambda value, index: _build_ballot(rule, source, value, index)
    )
    return when(candidate.isNotNull(), ballots).otherwise(array())


def _build_ballot(
    rule: FieldRule, source: str, value: Column, label_index: Column | int = 0
) -> Column:
    """Build a ballot struct. It sorts by preference score, then by earliest position, so a group's maximum wins."""
    return record(
        merit=rule.prefer(value),
        source_earliness=lit(-rule.ballot_order.index(source)),
        label_earliness=lit(-label_index),
        key=rule.key(
            value, *(F.col(f"{source}_{field}") for field in rule.key_context)
        ),
        source=lit(source),
        value=value,
    )


def _non_empty_keys(ballots: Column) -> Column:
    return F.filter(ballots["key"], lambda key: key != "")
