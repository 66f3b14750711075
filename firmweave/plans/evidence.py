"""Audit reports for fusion: the votes, conflicts and provenance behind the fused values."""

from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from firmweave.operators.frames import record, explode_records, build_summary_table
from firmweave.operators.voting import FieldRule, source_count, resolve_fields_by_vote
from firmweave.plans.fusion import (
    COMPANY_FIELDS,
    FUSED_COLUMNS,
    read_multi_source_entities,
    read_entities,
    vote_and_score,
)
from firmweave.plans.rules import COMPANY_RULES, LOCATION
from firmweave.sources.catalog import SOURCE_NAMES


def explain_field_decisions(
    entities: DataFrame, only: Callable[[FieldRule], Column] | None = None
) -> DataFrame:
    """Return one row per entity and ``field`` with the candidates, chosen ``value``, its ``source`` and vote metrics.

    Locations are formatted as ``<country> / <region>``.

    Args:
        only: Builds a predicate, evaluated after voting, that selects which of an entity's fields to include.
            Defaults to all fields.
    """

    def build_decision(rule: FieldRule) -> Column:
        decision = record(
            field=lit(rule.name),
            **{
                f"{source}_value": _format_value(rule, rule.candidate(source))
                for source in SOURCE_NAMES
            },
            value=_format_value(rule, col(rule.name)),
            source=rule.chosen_source,
            rule=rule.decision,
            defined=rule.defined,
            similarity=rule.similarity,
        )
        return when(only(rule), decision) if only else decision

    decisions = resolve_fields_by_vote(entities, COMPANY_RULES).select(
        "domain", explode_records(map(build_decision, COMPANY_RULES))
    )
    return decisions.where("field IS NOT NULL")


def get_multi_source_match_keys(
    entities: DataFrame, rules: Sequence[FieldRule] = COMPANY_RULES
) -> DataFrame:
    """Return each source's match keys as ``<source>_<field>`` columns for entities with multiple sources."""
    multi_source = entities.where(source_count(SOURCE_NAMES) > 1)
    return multi_source.select(
        *(
            rule.match_keys(source).alias(f"{source}_{rule.name}")
            for rule, source in product(rules, SOURCE_NAMES)
        )
    )


def resolve_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of every entity with its resolved value and the rule that selected it."""
    return explain_field_decisions(read_entities(spark, data_dir)).select(
        "domain", "field", "value", "rule", "defined", "similarity"
    )


def best_agreed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields on which sources agreed, with the preferred raw value and its source."""
    agreed = explain_field_decisions(
        read_entities(spark, data_dir), only=lambda rule: rule.similarity > 0
    )
    return agreed.select("domain", "field", "value", "source", "similarity")


def priority_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields resolved by source priority, with the chosen source and the number of candidates."""
    fallbacks = explain_field_decisions(
        read_multi_source_entities(spark, data_dir), only=lambda rule: rule.is_conflict
    )
    return fallbacks.select("domain", "field", "value", "source", "defined")


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field on which no two sources agreed, with all candidate values for review."""
    conflicts = explain_field_decisions(
        read_multi_source_entities(spark, data_dir), only=lambda rule: rule.is_conflict
    )
    return conflicts.selectExpr(
        "domain", "field", *(f"{s}_value" for s in SOURCE_NAMES), "value AS chosen"
    )


def outvoted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outvoted values alongside the chosen value, as corrections to report back to each source."""

    def build_correction(rule: FieldRule, source: str) -> Column:
        is_outvoted = (rule.similarity > 0) & ~array_contains(
            rule.agreeing["source"], source
        )
        correction = record(
            field=lit(rule.name),
            source=lit(source),
            value=_format_value(rule, rule.candidate(source)),
            chosen=_format_value(rule, col(rule.name)),
            similarity=rule.similarity,
        )
        return when(is_outvoted & (size(rule.match_keys(source)) > 0), correction)

    multi_source = read_multi_source_entities(spark, data_dir)
    corrections = explode_records(
        build_correction(rule, source)
        for rule, source in product(COMPANY_RULES, SOURCE_NAMES)
    )
    return (
        resolve_fields_by_vote(multi_source, COMPANY_RULES)
        .select("domain", corrections)
        .where("field IS NOT NULL")
    )


def field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ballots in each winning group, flagging the one whose raw value was chosen."""

    def get_winning_ballots(rule: FieldRule) -> Column:
        def build_ballot_record(ballot: Column, index: Column) -> Column:
            value = ballot["value"]
            return record(
                field=lit(rule.name),
                position=index + 1,
                source=ballot["source"],
                value=value["country"] if rule is LOCATION else value,
                region=(
                    value["region"] if rule is LOCATION else lit(None).cast("string")
                ),
                similarity=rule.similarity,
                chosen=ballot == rule.chosen_ballot,
            )

        return coalesce(transform(rule.agreeing, build_ballot_record), array())

    resolved = resolve_fields_by_vote(read_entities(spark, data_dir), COMPANY_RULES)
    return resolved.select(
        "domain", inline(concat(*map(get_winning_ballots, COMPANY_RULES)))
    )


def field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fused records with the source and decision rule for each value."""
    provenance_columns = []
    for rule in COMPANY_RULES:
        provenance_columns += [
            rule.chosen_source,
            rule.decision.alias(f"{rule.name}_rule"),
        ]
    return vote_and_score(read_entities(spark, data_dir)).select(
        *FUSED_COLUMNS, *provenance_columns
    )


def source_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each pair of sources shares a match key for a field, where both vote on it."""
    row_exprs = (
        {
            "field": f"'{field}'",
            "source_a": f"'{a}'",
            "source_b": f"'{b}'",
            "compared": f"count_if(size({a}_{field}) > 0 AND size({b}_{field}) > 0)",
            "agreeing": f"count_if(arrays_overlap({a}_{field}, {b}_{field}))",
        }
        for field, (a, b) in product(COMPANY_FIELDS, combinations(SOURCE_NAMES, 2))
    )
    matrix = build_summary_table(
        get_multi_source_match_keys(read_multi_source_entities(spark, data_dir)),
        row_exprs,
    )
    return matrix.withColumn("rate", try_divide("agreeing", "compared"))


def completeness_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values filled and the existing values replaced by fusion, per source and field."""
    populated_flags = {}
    for rule in COMPANY_RULES:
        for column in (
            rule.name,
            *(f"{source}_{rule.name}" for source in SOURCE_NAMES),
        ):
            populated_flags[f"has_{column}"] = rule.is_defined(col(column))
    row_exprs = (
        {
            "source": f"'{source}'",
            "field": f"'{field}'",
            "entities": f"count_if(in_{source})",
            "own_filled": f"count_if(has_{source}_{field})",
            "fused_filled": f"count_if(in_{source} AND has_{field})",
            "gained": f"count_if(in_{source} AND has_{field} AND NOT has_{source}_{field})",
            "replaced": f"count_if(has_{source}_{field} AND {source}_{field} <> {field})",
        }
        for source, field in product(SOURCE_NAMES, COMPANY_FIELDS)
    )
    return build_summary_table(
        resolve_fields_by_vote(
            read_entities(spark, data_dir), COMPANY_RULES
        ).withColumns(populated_flags),
        row_exprs,
    )


def _format_value(rule: FieldRule, value: Column) -> Column:
    return (
        concat(value["country"], lit(" / "), value["region"])
        if rule is LOCATION
        else value
    )
