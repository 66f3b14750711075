"""Cluster domains that belong to the same business, based on shared phone numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    size,
)

from firmweave.functions.keys import phone_key
from firmweave.operators.components import connected_components
from firmweave.operators.frames import sql
from firmweave.operators.linking import filter_unique_keys
from firmweave.operators.ranking import top_per_group
from firmweave.operators.skew import look_up
from firmweave.plans.fusion import fuse_entities, link_companies
from firmweave.sources.tables import SourceTables
from firmweave.workspace import run_concurrently, stage, stage_unless_small

# A number shared by more domains than this is treated as a switchboard or placeholder and creates no edges.
MAX_DOMAINS_PER_PHONE = 10

# Column groups for the golden record. The columns in each group are selected together.
_GOLDEN_RECORD_FIELDS = (("category",), ("country", "region"), ("phone",), ("name",))


def select_domain_phones(tables: SourceTables) -> SourceTables:
    """Select the clustering inputs, ``domain`` and ``phone``, from each source's valid rows."""
    return tables.valid().aligned("domain", "phone")


def phones_held(tables: SourceTables) -> DataFrame:
    """Return the distinct ``domain`` and ``phone_key`` pairs of the linkable rows. The key may be missing."""
    linkable_df = tables.per_source(
        lambda s, df: filter_unique_keys(df, "domain") if s.shares_domains else df
    )
    return linkable_df.select(
        "domain", phone_key("phone").alias("phone_key")
    ).distinct()


def find_connected_domains(
    phones_df: DataFrame, max_domains: int = MAX_DOMAINS_PER_PHONE
) -> DataFrame:
    """Return the ``cluster`` and ``cluster_size`` of each ``domain`` that shares a phone number with another."""
    # Keeping max_domains + 1 domains per number is enough to detect that it exceeds the limit.
    capped_df = top_per_group(
        phones_df.where("phone_key <> ''"), ["phone_key"], ["domain"], max_domains + 1
    )
    domains_by_phone_df = capped_df.groupBy("phone_key").agg(
        collect_list("domain").alias("domains")
    )
    shared_phones_df = domains_by_phone_df.where(
        size("domains").between(2, max_domains)
    )
    edges_df = shared_phones_df.selectExpr(
        "array_min(domains) AS a", "explode(domains) AS b"
    ).where("a <> b")
    return stage_unless_small(connected_components(edges_df), "clusters").toDF(
        "domain", "cluster", "cluster_size"
    )


def with_cluster_columns(df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Add ``cluster`` and ``cluster_size``. An unconnected domain forms a singleton cluster."""
    defaults = {
        "cluster": coalesce("cluster", "domain"),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return look_up(df, clusters_df, ["domain"]).withColumns(defaults)


def cluster_domains(tables: SourceTables) -> DataFrame:
    """Return each ``domain`` of the linkable phone rows with its ``cluster`` and ``cluster_size``."""
    phones_df = stage(phones_held(tables), "phones-held")
    return with_cluster_columns(
        phones_df.select("domain").distinct(), find_connected_domains(phones_df)
    )


def build_golden_records(fused_df: DataFrame) -> DataFrame:
    """Build one golden record per ``cluster``, selecting the value with the highest total score for each field."""
    values = posexplode(
        array(*(array(*columns) for columns in _GOLDEN_RECORD_FIELDS))
    ).alias("field", "value")
    # Pre-aggregate equal values so that a very large cluster is not collected in a single task.
    support_df = (
        fused_df.select("cluster", "cluster_size", "score", values)
        .groupBy("cluster", "cluster_size", "field", "value")
        .agg(
            *sql(
                "sum(score) AS weight",
                "count(*) AS records",
                "max(score) AS best_score",
            )
        )
    )
    field_exprs = []
    for field_index, columns in enumerate(_GOLDEN_RECORD_FIELDS):
        best_sql = f"min(struct(-weight, value)) FILTER (WHERE field = {field_index} AND NOT array_contains(value, ''))"
        field_exprs += [
            f"coalesce({best_sql}.value[{i}], '') AS {column}"
            for i, column in enumerate(columns)
        ]
    # Every record explodes into one row per field, so any single field gives the record count.
    record_count_sql = "sum(records) FILTER (WHERE field = 0) AS records"
    return support_df.groupBy("cluster", col("cluster_size").alias("domains")).agg(
        *sql(record_count_sql, *field_exprs, "max(best_score) AS best_score")
    )


def company_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group domains into businesses by following shared phone numbers transitively."""
    return cluster_domains(select_domain_phones(SourceTables.read(spark, data_dir)))


def cluster_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per business from the fused records of all its domains."""
    tables = SourceTables.read(spark, data_dir)

    def fuse_linked() -> DataFrame:
        return stage_unless_small(
            fuse_entities(link_companies(tables, keep_set_aside=False)), "fused"
        )

    def find_clusters() -> DataFrame:
        return find_connected_domains(phones_held(select_domain_phones(tables)))

    return build_golden_records(
        with_cluster_columns(*run_concurrently(spark, [fuse_linked, find_clusters]))
    )
