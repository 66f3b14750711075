"""Record linkage audits. They use per-domain row counts, which avoids join fan-out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmweave.functions.domains import is_valid_domain
from firmweave.operators.frames import row_digest, sql, build_summary_table
from firmweave.sources.catalog import SOURCE_NAMES, SOURCES, Source
from firmweave.sources.tables import SourceTables


def count_rows_per_domain(tables: SourceTables) -> DataFrame:
    """Return each distinct ``domain`` with an ``is_valid`` flag and one row count column per source."""
    counts = sql(
        *(f"count_if(source = '{source}') AS {source}" for source in SOURCE_NAMES)
    )
    return (
        tables.stacked("domain")
        .groupBy("domain")
        .agg(*counts, is_valid_domain("domain").alias("is_valid"))
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row count into invalid, set-aside (excluded from linking), matched and unmatched."""

    def linkable_sql(source: Source) -> str:
        condition = (
            f"is_valid AND {source.name} = 1" if source.shares_domains else "is_valid"
        )
        return f"IF({condition}, {source.name}, 0) AS linkable_{source.name}"

    def build_metrics(source: str) -> dict[str, str]:
        set_aside_sql = f"IF(is_valid, {source} - linkable_{source}, 0)"
        metrics = {
            "raw_rows": source,
            "invalid_rows": f"IF(is_valid, 0, {source})",
            "set_aside_rows": set_aside_sql,
            "matched_rows": f"IF(sources > 1, linkable_{source}, 0)",
            "lone_rows": f"IF(sources = 1, linkable_{source}, 0)",
            "entities": f"IF(linkable_{source} > 0, combinations, {set_aside_sql})",
        }
        return {"source": f"'{source}'"} | {
            name: f"coalesce(sum({expr}), 0)" for name, expr in metrics.items()
        }

    counts_df = count_rows_per_domain(SourceTables.read(spark, data_dir)).selectExpr(
        "*", *map(linkable_sql, SOURCES)
    )
    source_count_sql = " + ".join(
        f"int(linkable_{source} > 0)" for source in SOURCE_NAMES
    )
    fan_out_sql = " * ".join(
        f"greatest(linkable_{source}, 1)" for source in SOURCE_NAMES
    )
    link_stats_df = counts_df.selectExpr(
        "*", f"{source_count_sql} AS sources", f"{fan_out_sql} AS combinations"
    )
    return build_summary_table(link_stats_df, map(build_metrics, SOURCE_NAMES))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid domains that each combination of sources covers, to show what each source adds."""
    return (
        count_rows_per_domain(SourceTables.read(spark, data_dir))
        .where("is_valid")
        .groupBy(*sql(*(f"{source} > 0 AS in_{source}" for source in SOURCE_NAMES)))
        .agg(
            *sql("count(*) AS domains", f"sum({' + '.join(SOURCE_NAMES)}) AS row_count")
        )
        .selectExpr("*", "domains / sum(domains) OVER () AS share")
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate domains in the social or website source, and count the linked records each produces."""

    def select_versions(source: Source, df: DataFrame) -> DataFrame:
        version = lit(b"") if source.shares_domains else row_digest(*source.columns)
        return df.select(col(source.domain).alias("domain"), version.alias("version"))

    versions_df = SourceTables.read(spark, data_dir).valid().per_source(select_versions)
    row_counts = (
        f"sum(IF(source = '{source}', count, 0)) AS {source}_rows"
        for source in SOURCE_NAMES
    )
    version_counts = (
        f"count_if(source = '{source}') AS {source}_versions"
        for source in ("social", "website")
    )
    return (
        versions_df.groupBy("domain", "source", "version")
        .count()
        .groupBy("domain")
        .agg(*sql(*row_counts, *version_counts))
        .where("social_rows > 1 OR website_rows > 1")
        .selectExpr(
            "*",
            "greatest(social_rows, 1) * greatest(website_rows, 1) AS linked_records",
        )
    )
