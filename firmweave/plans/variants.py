"""Fusion variants: stricter or broader match keys, additional fields, and more or less conservative linking."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, sort_array

from firmweave.functions import keys
from firmweave.functions.domains import repair_domain
from firmweave.operators.frames import evaluate_once
from firmweave.operators.skew import look_up
from firmweave.operators.voting import resolve_fields_by_vote
from firmweave.plans.fusion import (
    COMPANY_FIELDS,
    FUSED_COLUMNS,
    fuse,
    fuse_entities,
    link_on_domain,
    merge_field,
    read_entities,
    vote_and_score,
)
from firmweave.plans.listings import collapse_duplicates
from firmweave.plans.rules import (
    CITY,
    COMPANY_RULES,
    INTERNATIONAL_PHONE,
    NAME,
    PHONE,
    POSTCODE,
    STRICT_LOCATION,
)
from firmweave.sizing import INLINE_WORDS
from firmweave.sources.catalog import SOURCE_NAMES, Source
from firmweave.sources.countries import with_country_columns
from firmweave.sources.tables import SourceTables, read_table
from firmweave.workspace import stage, stage_unless_small


def merge_multilingual_names(tables: SourceTables, legal_forms: DataFrame) -> DataFrame:
    """Vote on names by their Unicode word tokens, also treating each ``word`` in ``legal_forms`` as a stop word."""
    name_tables = tables.aligned("domain", "name")
    inline_limit = INLINE_WORDS.of(legal_forms.sparkSession)
    stop_words = [row.word for row in legal_forms.select("word").take(inline_limit + 1)]
    if len(stop_words) <= inline_limit:
        rule = replace(
            NAME, key=partial(keys.multilingual_name_key, legal_forms=stop_words)
        )
        return merge_field(link_on_domain(name_tables), rule)

    # The list is too long to inline in an expression, so anti-join the name tokens against it instead.
    names_df = name_tables.per_source(lambda _, rows: rows).select("name").distinct()
    tokens_df = names_df.select(
        "name", explode(keys.multilingual_name_words(col("name"))).alias("word")
    )
    filtered_tokens_df = look_up(
        tokens_df, legal_forms.select("word"), ["word"], "left_anti"
    )
    key_expr = keys.word_set_key(sort_array(collect_list("word")))
    name_keys_df = stage(
        filtered_tokens_df.groupBy("name").agg(key_expr.alias("name_key")), "name-keys"
    )
    keyed_tables = name_tables.transform(
        lambda _, rows: look_up(rows, name_keys_df, ["name"])
    )
    return merge_field(
        link_on_domain(keyed_tables),
        replace(NAME, key=lambda _, key: key, key_context=("name_key",)),
    )


def merge_international_phones(
    tables: SourceTables, countries_df: DataFrame
) -> DataFrame:
    """Vote on phone numbers after prefixing each national number with the dial code of its row's country."""
    phone_tables = tables.aligned("domain", "phone", "country")
    enriched_tables = phone_tables.transform(
        lambda _, rows: with_country_columns(rows, countries_df, "dial_code").drop(
            "country"
        )
    )
    return merge_field(link_on_domain(enriched_tables), INTERNATIONAL_PHONE)


def with_repaired_domain(source: Source, rows: DataFrame) -> DataFrame:
    """Normalize a source's padded, capitalized or URL-formatted domains to bare hostnames."""
    return rows.withColumn(
        source.domain, evaluate_once(repair_domain(col(source.domain)))
    )


def split_on_name_conflict(entities_df: DataFrame) -> DataFrame:
    """Split entities with conflicting names and no matching phones into one row per source, flagged ``was_split``."""
    flagged_df = resolve_fields_by_vote(entities_df, [NAME, PHONE]).withColumn(
        "was_split", NAME.is_conflict & (PHONE.similarity == 0)
    )
    sources_sql = ", ".join(
        f"IF(in_{source}, '{source}', NULL)" for source in SOURCE_NAMES
    )
    exploded_df = flagged_df.selectExpr(
        "*",
        f"explode_outer(IF(was_split, array_compact(array({sources_sql})), NULL)) AS part",
    )
    select_exprs = []
    for source in SOURCE_NAMES:
        keep_condition = f"(NOT was_split OR part = '{source}')"
        select_exprs.append(f"in_{source} AND {keep_condition} AS in_{source}")
        select_exprs += [
            f"IF({keep_condition}, {source}_{field}, NULL) AS {source}_{field}"
            for field in COMPANY_FIELDS
        ]
    return exploded_df.selectExpr("domain", "was_split", *select_exprs)


def merge_location_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote on country and region together, so that two sources that agree on a region outvote the third."""
    return merge_field(read_entities(spark, data_dir, "location"), STRICT_LOCATION)


def merge_name_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote on names in any script, also ignoring the legal forms listed in ``legal_forms``."""
    return merge_multilingual_names(
        SourceTables.read(spark, data_dir), read_table(spark, data_dir, "legal_forms")
    )


def merge_phone_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote on phone numbers normalized to international format, so that national and ``00``-prefixed forms match."""
    return merge_international_phones(
        SourceTables.read(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def resolve_other_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's city and postcode by vote, each with its own sources and match key."""
    return resolve_fields_by_vote(
        read_entities(spark, data_dir, CITY.name, POSTCODE.name), [CITY, POSTCODE]
    ).select(
        "domain",
        CITY.name,
        CITY.defined,
        CITY.similarity,
        POSTCODE.name,
        POSTCODE.defined.alias("zip_defined"),
        POSTCODE.similarity.alias("zip_similarity"),
    )


def fuse_by_trust_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take each field from its most trusted source, and count the fields that differ from the voted value."""
    voted_df = resolve_fields_by_vote(read_entities(spark, data_dir), COMPANY_RULES)
    comparison_df = voted_df.withColumns(
        {f"trusted_{rule.name}": rule.most_trusted() for rule in COMPANY_RULES}
    )
    diff_count_expr = " + ".join(
        f"int(trusted_{field} <> {field})" for field in COMPANY_FIELDS
    )
    return comparison_df.selectExpr(
        "domain",
        "trusted_category AS category",
        "trusted_location.*",
        "trusted_phone AS phone",
        "trusted_name AS name",
        f"{diff_count_expr} AS fields_differing",
    )


def split_conflicting_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse conservatively, keeping rows separate if they share a domain but appear to describe different companies."""
    return vote_and_score(
        split_on_name_conflict(read_entities(spark, data_dir))
    ).select(*FUSED_COLUMNS, "was_split")


def fuse_repaired_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize URL-formatted, capitalized or padded domains so their rows are not dropped, then fuse as usual."""
    return fuse(SourceTables.read(spark, data_dir).transform(with_repaired_domain))


def fuse_deduplicated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings before fusing, so that a place scraped twice is not excluded from linking."""

    def prepare_source(source: Source, rows: DataFrame) -> DataFrame:
        if not source.shares_domains:
            return source.align(rows, "domain", *COMPANY_FIELDS)
        return stage_unless_small(
            source.align(collapse_duplicates(rows), "domain", *COMPANY_FIELDS), "places"
        )

    return fuse_entities(
        link_on_domain(SourceTables.read(spark, data_dir).transform(prepare_source))
    )
