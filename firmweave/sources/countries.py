"""Enrich rows from the ``countries`` lookup table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firmweave.functions.text import fold
from firmweave.operators.skew import look_up


def with_country_columns(
    df: DataFrame, countries: DataFrame, *columns: str, name: Column | None = None
) -> DataFrame:
    """Add ``columns`` from ``countries`` by joining on country name. Unmatched rows get nulls.

    Args:
        name: The country name to look up. Defaults to the normalized ``country`` column.
    """
    keyed_df = df.withColumn("_country", fold("country") if name is None else name)
    return look_up(
        keyed_df,
        countries.selectExpr("country_name AS _country", *columns),
        ["_country"],
    ).drop("_country")


def with_region_code(df: DataFrame, countries: DataFrame, name: Column) -> DataFrame:
    """Add ``region_code`` by joining on ``country_code`` and region name, using the lowest code if several match."""
    regions = countries.selectExpr("country_code", "inline(regions)")
    region_codes = regions.groupBy(
        "country_code", col("region_name").alias("_region")
    ).agg(F.min("region_code").alias("region_code"))
    return look_up(
        df.withColumn("_region", name), region_codes, ["country_code", "_region"]
    ).drop("_region")
