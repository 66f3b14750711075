"""Data profiling jobs that compute exact statistics for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from firmweave.operators import profiles
from firmweave.operators.frames import create_local_dataframe
from firmweave.sources.catalog import Source
from firmweave.sources.tables import SourceTables
from firmweave.workspace import new_temp_path, store

PREVIEW_ROWS = 20
TOP_VALUES = 10
FORMAT_PROFILE_COLUMNS = ("phone", "raw_phone", "zip_code")


def count_rows(tables: SourceTables) -> DataFrame:
    """Return the ``row_count`` of each source."""
    return tables.per_source(lambda _, df: df.selectExpr("count(*) AS row_count"))


def profile_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the rows with a valid domain and write a small preview to ``preview/<source>``."""
    output_dir = output_dir or new_temp_path(spark, "profile")
    tables = SourceTables.read(spark, data_dir).valid()

    def write_preview(source: Source, df: DataFrame) -> DataFrame:
        # Unlike a limit inside a write, ``take`` stops scanning as soon as it has enough rows.
        preview = create_local_dataframe(spark, df.take(PREVIEW_ROWS), source.schema)
        return store(preview.coalesce(1), f"{output_dir}/preview/{source.name}")

    tables.run(write_preview)
    return tables.per_source(lambda _, df: profiles.describe(df))


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every column of the valid rows in one scan, skipping the expensive distinct counts."""
    return (
        SourceTables.read(spark, data_dir)
        .valid()
        .per_source(lambda _, df: profiles.summarise(df))
    )


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for every column of the valid rows."""
    return (
        SourceTables.read(spark, data_dir)
        .valid()
        .per_source(lambda _, df: profiles.count_distinct(df))
    )


def profile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's valid rows."""
    return count_rows(SourceTables.read(spark, data_dir).valid())


def profile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of each source: the first twenty valid rows, ordered by domain."""
    tables = SourceTables.read(spark, data_dir).valid()
    return tables.per_source(
        lambda source, df: df.orderBy(source.domain, *source.columns).limit(
            PREVIEW_ROWS
        )
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values in each column to reveal shared platforms, placeholders and skew."""
    tables = SourceTables.read(spark, data_dir)
    top_values = tables.per_source(lambda _, df: profiles.top_values(df, TOP_VALUES))
    return top_values.join(
        count_rows(tables).toDF("source", "all_rows"), "source"
    ).selectExpr(
        "source",
        "column_name",
        "position",
        "value",
        "row_count",
        "row_count / all_rows AS share",
    )


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phone and postcode format patterns in each source to inform match key design."""

    def profile_formats(source: Source, df: DataFrame) -> DataFrame:
        return profiles.value_shapes(
            df.select(
                *(name for name in FORMAT_PROFILE_COLUMNS if name in source.columns)
            )
        )

    return SourceTables.read(spark, data_dir).per_source(profile_formats)
