"""Validate source schemas, domains and locations before fusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, when

from firmweave.functions.domains import is_valid_domain
from firmweave.functions.text import fold, null_if_empty
from firmweave.sources.catalog import Source
from firmweave.sources.countries import with_country_columns, with_region_code
from firmweave.sources.tables import SourceTables, read_table, with_valid_domain
from firmweave.workspace import new_temp_path, write_all


def get_invalid_domain_rows(source: Source, df: DataFrame) -> DataFrame:
    """Return the rows that fusion would drop, with a ``reason`` stating whether the domain is missing or malformed."""
    reason_expr = f"IF({source.domain} <> '', 'malformed', 'missing') AS reason"
    return df.where(~is_valid_domain(source.domain)).selectExpr("*", reason_expr)


def quarantine(tables: SourceTables, output_dir: str) -> SourceTables:
    """Overwrite ``accepted/<source>`` and ``quarantined/<source>``, and return the quarantined rows."""

    def split_and_write(source: Source, df: DataFrame) -> DataFrame:
        splits = {
            "accepted": with_valid_domain(source, df),
            "quarantined": get_invalid_domain_rows(source, df),
        }
        return write_all(
            {
                f"{output_dir}/{name}/{source.name}": split_df
                for name, split_df in splits.items()
            }
        )[-1]

    return tables.run(split_and_write)


def validate_locations(locations_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add the ``country_code``, ``region_code`` and validation ``status`` for each ``country`` and ``region``."""
    country = null_if_empty(fold("country"))
    region = null_if_empty(fold("region"))
    enriched_df = with_region_code(
        with_country_columns(locations_df, countries_df, "country_code", name=country),
        countries_df,
        region,
    )
    status = (
        when(country.isNull(), "missing_country")
        .when(isnull("country_code"), "unknown_country")
        .when(region.isNull(), "missing_region")
        .when(isnull("region_code"), "unknown_region")
        .otherwise("ok")
    )
    return enriched_df.select(
        *locations_df.columns, "country_code", "region_code", status.alias("status")
    )


def schema_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind each table to its source schema by column name and union the results. A missing column raises an error."""
    return SourceTables.read(spark, data_dir).per_source(lambda _, df: df)


def domain_is_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's distinct domains against the domain syntax required for fusion."""
    domains_df = SourceTables.read(spark, data_dir).stacked("domain")
    domain_counts_df = domains_df.groupBy("source", "domain").agg(
        count("*").alias("row_count")
    )
    return domain_counts_df.withColumn("is_valid", is_valid_domain("domain"))


def filter_valid_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a valid domain from all sources, projected to the fields used in fusion."""
    valid_tables = SourceTables.read(spark, data_dir).valid()
    return valid_tables.stacked(
        "domain", "name", "category", "phone", "country", "region"
    )


def quarantine_invalid_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each source into accepted and quarantined rows, and return the quarantined rows with their reason."""
    quarantined_tables = quarantine(
        SourceTables.read(spark, data_dir),
        output_dir or new_temp_path(spark, "quarantine"),
    )
    return quarantined_tables.stacked("domain", "name", "phone", keep=("reason",))


def location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's distinct countries and regions against the ``countries`` reference table."""
    locations_df = SourceTables.read(spark, data_dir).stacked("country", "region")
    location_counts_df = locations_df.groupBy(*locations_df.columns).agg(
        count("*").alias("row_count")
    )
    return validate_locations(
        location_counts_df, read_table(spark, data_dir, "countries")
    )
