"""Publish the fused records as a single ranked CSV file or as a table partitioned by country."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from firmweave.errors import SetupError
from firmweave.operators.ranking import sort_evenly
from firmweave.plans.fusion import (
    COMPANY_FIELDS,
    FUSED_COLUMNS,
    FUSED_SCHEMA,
    fuse_entities,
    fused_companies,
    link_on_domain,
)
from firmweave.plans.reports import get_ranking_order
from firmweave.sources.catalog import SOURCES
from firmweave.sources.countries import with_country_columns
from firmweave.sources.csv_files import read_export, write_sorted_csv
from firmweave.sources.tables import SourceTables, read_table
from firmweave.workspace import (
    run_concurrently,
    exists_within,
    new_temp_path,
    stage_unless_small,
)

UNKNOWN_COUNTRY = "unknown"


def fuse_exports(
    spark: SparkSession,
    social_path: str,
    listing_path: str,
    website_path: str,
    output_dir: str,
    single_file: bool = True,
) -> DataFrame:
    """Run the end-to-end batch job: fuse the three CSV exports, write ranked CSV and return the written records.

    A missing column fails the job before ``output_dir`` is modified. Otherwise the directory is overwritten,
    so the job is idempotent and safe to rerun after an interruption.
    """
    input_paths = (social_path, listing_path, website_path)
    for path in input_paths:
        if exists_within(spark, path, output_dir):
            raise SetupError(
                f"The result would replace {output_dir}, which holds the export {path}."
            )
    read_tasks = (
        partial(read_export, spark, path, source)
        for path, source in zip(input_paths, SOURCES)
    )
    exports = SourceTables(dict(zip(SOURCES, run_concurrently(spark, read_tasks))))
    # Stage the parsed rows: linking scans its input twice, and each CSV scan requires a full parse.
    parsed = (
        exports.valid()
        .aligned("domain", *COMPANY_FIELDS)
        .run(lambda s, df: stage_unless_small(df, s.name))
    )
    fused_df = fuse_entities(link_on_domain(parsed, validate=False, from_files=True))
    return write_sorted_csv(fused_df, output_dir, get_ranking_order(), single_file)


class CountryPartitionedTable:
    """A Parquet table of fused records, partitioned by ``country_code``.

    Records are materialized before any partition is overwritten, so they may be derived from the table itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def publish_all(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "static")

    def publish_one(self, df: DataFrame, country_code: str) -> None:
        """Overwrite one country's partition with the matching rows of ``df``, leaving other partitions untouched."""
        country_df = df.where(col("country_code") == country_code)
        if country_df.isEmpty():
            raise ValueError(f"There are no records to publish for {country_code!r}.")
        self._write(country_df, "dynamic")

    def read(self) -> DataFrame:
        """Read the published table."""
        stored_df = self.spark.read.schema(
            f"{FUSED_SCHEMA}, country_code string"
        ).parquet(self.path)
        return stored_df.select("country_code", *FUSED_COLUMNS).fillna(
            "", "country_code"
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Sorting limits each task to a few output partitions while still spreading the largest country across tasks.
        writer = sort_evenly(df, ["country_code"]).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy="country_code")


def with_country_code(fused_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add the ``country_code`` partition column to the fused records."""
    return with_country_columns(fused_df, countries_df, "country_code").fillna(
        UNKNOWN_COUNTRY, "country_code"
    )


def csv_sink_single(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fused records, highest score first, to one CSV file with a header under ``ranked`` and return them."""
    output_path = f"{output_dir or new_temp_path(spark, 'csv')}/ranked"
    return write_sorted_csv(
        fused_companies(spark, data_dir), output_path, get_ranking_order()
    )


def publish_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fused records under ``by_country``, then overwrite only the largest country's partition."""
    table = CountryPartitionedTable(
        spark, f"{output_dir or new_temp_path(spark, 'published')}/by_country"
    )
    countries_df = read_table(spark, data_dir, "countries")
    table.publish_all(with_country_code(fused_companies(spark, data_dir), countries_df))
    published_df = table.read()
    if (
        largest := published_df.groupBy("country_code")
        .count()
        .orderBy(desc("count"), "country_code")
        .first()
    ):
        table.publish_one(published_df, largest.country_code)
    return table.read()
