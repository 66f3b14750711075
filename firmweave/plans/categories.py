"""Rank categories per domain and map category labels between sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, desc, explode, expr, lit

from firmweave.functions.keys import category_keys
from firmweave.operators.frames import most_frequent_value, alias_columns
from firmweave.operators.linking import filter_unique_keys
from firmweave.operators.ranking import scan_groups
from firmweave.operators.skew import look_up
from firmweave.sources.catalog import LISTING, WEBSITE
from firmweave.sources.tables import SourceTables, source_bitmask
from firmweave.workspace import stage_unless_small


def category_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each domain's category keys by source count, then by row count."""
    categories_df = (
        SourceTables.read(spark, data_dir).valid().stacked("domain", "category")
    )
    support_df = (
        categories_df.withColumn("category_key", explode(category_keys("category")))
        .groupBy("domain", "category_key")
        .agg(*alias_columns(sources=bit_count(source_bitmask()), row_count=count("*")))
    )
    ranking_order = [desc("sources"), desc("row_count"), "category_key"]
    ranked_df = scan_groups(
        support_df, ["domain"], ranking_order, running_counts={"position": lit(True)}
    )
    return ranked_df.withColumn("position", expr("int(position)"))


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map website category labels to listing labels based on their co-occurrence on the same domains."""
    tables = (
        SourceTables.read(spark, data_dir, LISTING, WEBSITE)
        .valid()
        .aligned("domain", "category")
    )
    websites_df = (
        tables[WEBSITE]
        .select("domain", explode(category_keys("category")).alias("website_key"))
        .distinct()
    )
    listings_df = filter_unique_keys(tables[LISTING], "domain")
    pair_counts_df = (
        look_up(
            stage_unless_small(websites_df, "site-labels"),
            listings_df,
            ["domain"],
            "inner",
        )
        .withColumn("listing_key", explode(category_keys("category")))
        .groupBy("website_key", "listing_key")
        .agg(count("*").alias("domains"))
    )
    pair_counts_df = stage_unless_small(pair_counts_df, "label-pairs")
    totals_df = pair_counts_df.groupBy("website_key").agg(
        *alias_columns(
            total=F.sum("domains"), best=most_frequent_value("listing_key", "domains")
        )
    )
    return look_up(pair_counts_df, totals_df, ["website_key"]).selectExpr(
        *pair_counts_df.columns,
        "domains / total AS share",
        "listing_key = best.listing_key AS is_best"
    )
