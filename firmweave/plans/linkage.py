"""Intermediate record linkage stages exposed as tables, for debugging why rows did or did not match."""

from pyspark.sql import DataFrame, SparkSession

from firmweave.operators.voting import FieldRule, source_count
from firmweave.plans.fusion import link_companies, link_on_domain, read_entities
from firmweave.plans.rules import CATEGORY, LOCATION, NAME, PHONE
from firmweave.sources.catalog import LISTING, SOCIAL, SOURCE_NAMES
from firmweave.sources.tables import SourceTables

PRESENCE_FLAGS = tuple(f"in_{source}" for source in SOURCE_NAMES)


def link_full_records(tables: SourceTables) -> DataFrame:
    """Join valid source rows on domain, keeping all columns. Listings that share a domain are excluded."""
    keyed = tables.transform(
        lambda source, df: df.withColumnRenamed(source.domain, "domain")
    )
    return link_on_domain(keyed, keep_set_aside=False).drop("set_aside")


def candidates(tables: SourceTables, rule: FieldRule) -> DataFrame:
    """Return each entity's domain and raw candidate values for one field, in voting order."""
    columns = [f"{source}_{rule.name}" for source in rule.ballot_order]
    if rule.name == LOCATION.name:
        columns = [
            _location_field_expr(source, field)
            for source in rule.ballot_order
            for field in ("country", "region")
        ]
    return link_companies(tables, [rule.name]).selectExpr("domain", *columns)


def linked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's values from every source, before voting."""
    text_columns = [
        f"{source}_{field}"
        for field in ("name", "category", "phone")
        for source in SOURCE_NAMES
    ]
    location_exprs = [
        _location_field_expr(source, field)
        for field in ("country", "region")
        for source in SOURCE_NAMES
    ]
    return read_entities(spark, data_dir).selectExpr(
        "domain", "set_aside", *PRESENCE_FLAGS, *text_columns, *location_exprs
    )


def link_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join social pages to listings with a unique domain, keeping all columns."""
    return link_full_records(SourceTables.read(spark, data_dir, SOCIAL, LISTING))


def link_three_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join all three sources on domain, keeping all columns."""
    return link_full_records(SourceTables.read(spark, data_dir))


def entity_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's domain, the first source that supplies it, and its source count."""
    when_clauses = " ".join(
        f"WHEN in_{source} THEN '{source}'" for source in SOURCE_NAMES
    )
    entities = link_companies(SourceTables.read(spark, data_dir), fields=())
    with_source_count = entities.withColumn("sources", source_count(SOURCE_NAMES))
    return with_source_count.selectExpr(
        "domain", f"CASE {when_clauses} END AS key_source", "sources"
    )


def append_shared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked entities plus the listings left unlinked because they share a domain."""
    entities = read_entities(spark, data_dir, "address")
    return entities.select("domain", "set_aside", *PRESENCE_FLAGS, "listing_address")


def name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's candidate names. Websites use the legal name, falling back to the site name."""
    return candidates(SourceTables.read(spark, data_dir), NAME)


def category_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's candidate categories, before they are split into labels."""
    return candidates(SourceTables.read(spark, data_dir), CATEGORY)


def phone_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's candidate phone numbers, with the listing source first."""
    return candidates(SourceTables.read(spark, data_dir), PHONE)


def location_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's complete (country, region) candidates, with the website source first."""
    return candidates(SourceTables.read(spark, data_dir), LOCATION)


def _location_field_expr(source: str, field: str) -> str:
    return f"{source}_location.{field} AS {source}_{field}"
