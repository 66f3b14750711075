"""Core fusion pipeline: validate records, link them on web domain, resolve each field by vote and score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmweave.functions.domains import is_valid_domain
from firmweave.operators import voting
from firmweave.operators.linking import link
from firmweave.operators.voting import FieldRule, source_count, resolve_fields_by_vote
from firmweave.plans.rules import CATEGORY, COMPANY_RULES, LOCATION, NAME, PHONE
from firmweave.sources.catalog import SOURCE_NAMES
from firmweave.sources.tables import SourceTables

COMPANY_FIELDS = tuple(rule.name for rule in COMPANY_RULES)
VALUE_COLUMNS = ("category", "country", "region", "phone", "name")
FUSED_COLUMNS = ("domain", *VALUE_COLUMNS, "score")
FUSED_SCHEMA = ", ".join(
    f"{column} {'int' if column == 'score' else 'string'}" for column in FUSED_COLUMNS
)


def link_on_domain(
    aligned_tables: SourceTables,
    validate: bool = True,
    keep_set_aside: bool = True,
    from_files: bool = False,
) -> DataFrame:
    """Link schema-aligned rows on domain. Listings that share a domain each become a separate entity.

    Args:
        validate: Whether to drop rows with a malformed domain.
        keep_set_aside: Whether to include listings left unlinked because they share a domain.
        from_files: Whether the rows are read from files with no intervening shuffle, which can save a scan.
    """
    ambiguous_source = next(
        (source.name for source, _ in aligned_tables.items() if source.shares_domains),
        None,
    )
    row_filter = is_valid_domain("domain") if validate else None
    tables = {source.name: df for source, df in aligned_tables.items()}
    return link(
        tables, "domain", ambiguous_source, row_filter, keep_set_aside, from_files
    )


def link_companies(
    tables: SourceTables,
    fields: Sequence[str] = COMPANY_FIELDS,
    keep_set_aside: bool = True,
) -> DataFrame:
    """Link the rows with a valid domain, pruning to the domain and ``fields`` before the shuffle."""
    return link_on_domain(
        tables.aligned("domain", *fields), keep_set_aside=keep_set_aside
    )


def link_stacked_records(
    records: DataFrame, *extra_columns: str, from_files: bool = False
) -> DataFrame:
    """Link validated rows from a unioned table containing ``source``, the fields to fuse and any ``extra_columns``."""
    tables = SourceTables.unstack(
        records.select("source", "domain", *COMPANY_FIELDS, *extra_columns)
    )
    return link_on_domain(tables, validate=False, from_files=from_files)


def vote_and_score(
    entities: DataFrame, rules: Sequence[FieldRule] = COMPANY_RULES
) -> DataFrame:
    """Add the fused columns to linked entities, keeping the candidate values and vote metadata."""
    resolved = resolve_fields_by_vote(entities, rules)
    return resolved.select(
        "*", "location.*", voting.quality_score(SOURCE_NAMES, rules).alias("score")
    )


def fuse_entities(
    entities: DataFrame, rules: Sequence[FieldRule] = COMPANY_RULES
) -> DataFrame:
    """Return one scored record per entity. Each field holds a raw source value, or '' if none is available."""
    return vote_and_score(entities, rules).select(*FUSED_COLUMNS)


def fuse(tables: SourceTables, rules: Sequence[FieldRule] = COMPANY_RULES) -> DataFrame:
    """Validate and link the three sources, and fuse each entity."""
    return fuse_entities(link_companies(tables, [rule.name for rule in rules]), rules)


def merge_field(entities: DataFrame, rule: FieldRule) -> DataFrame:
    """Resolve one field by vote, returning ``domain``, the value columns, ``defined`` and ``similarity``."""
    value_column = "location.*" if rule.name == LOCATION.name else rule.name
    vote_metrics = rule.defined.alias("defined"), rule.similarity.alias("similarity")
    return resolve_fields_by_vote(entities, [rule]).select(
        "domain", value_column, *vote_metrics
    )


def read_entities(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read and link the source tables, keeping ``fields`` (``COMPANY_FIELDS`` by default)."""
    return link_companies(SourceTables.read(spark, data_dir), fields or COMPANY_FIELDS)


def read_multi_source_entities(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    """Like ``read_entities``, but return only entities present in at least two sources."""
    linked = link_companies(
        SourceTables.read(spark, data_dir),
        fields or COMPANY_FIELDS,
        keep_set_aside=False,
    )
    return linked.where(source_count(SOURCE_NAMES) > 1)


def fused_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the three sources into one scored record per entity."""
    return fuse(SourceTables.read(spark, data_dir))


def merge_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's name by vote, ignoring word order, punctuation and legal forms."""
    return merge_field(read_entities(spark, data_dir, "name"), NAME)


def merge_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's category by voting across all labels from its sources."""
    return merge_field(read_entities(spark, data_dir, "category"), CATEGORY)


def merge_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's phone number by voting on its digits, preserving the source formatting."""
    return merge_field(read_entities(spark, data_dir, "phone"), PHONE)


def merge_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity's location by voting on country, taking country and region from the same source."""
    return merge_field(read_entities(spark, data_dir, "location"), LOCATION)


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's quality score and its component counts."""
    vote_metrics = [
        metric for rule in COMPANY_RULES for metric in (rule.defined, rule.similarity)
    ]
    scored = vote_and_score(read_entities(spark, data_dir))
    return scored.select(
        "domain", source_count(SOURCE_NAMES).alias("sources"), *vote_metrics, "score"
    )
