"""Approximate profiling with sketches and histograms. No rows are shuffled, so it can run routinely on large inputs."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, theta_sketch_agg, when

from firmweave.functions.domains import is_valid_domain
from firmweave.functions.keys import phone_key
from firmweave.functions.text import null_if_empty
from firmweave.operators import profiles
from firmweave.operators.frames import build_summary_table
from firmweave.sources.catalog import LISTING, SOURCE_NAMES, Source
from firmweave.sources.tables import SourceTables, read_source, with_valid_domain

HEAVY_HITTER_MIN_SHARE = 0.01

# 2**16 entries give a standard error of 0.4%.
_THETA_LG_NOM_ENTRIES = 16


def find_heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values making up at least ``min_share`` of a non-null column, with their ``count`` and the ``total``.

    The first pass finds candidates using ``2 / min_share`` counters, and the second counts only those.
    """
    freq_items_df = df.freqItems([column], support=min_share / 2).toDF("values")
    candidates_df = freq_items_df.selectExpr("explode(values) AS candidate")
    joined_df = df.join(
        broadcast(candidates_df), col(column) == col("candidate"), "left"
    )
    counts_df = (
        joined_df.groupBy("candidate")
        .count()
        .selectExpr("*", "sum(count) OVER () AS total")
    )
    heavy_hitters_df = counts_df.where(
        f"candidate IS NOT NULL AND count >= total * {min_share}"
    )
    return heavy_hitters_df.withColumnRenamed("candidate", column)


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every source column."""
    return SourceTables.read(spark, data_dir).per_source(
        lambda _, df: profiles.estimate_distinct(df)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value length percentiles for every column, to detect oversized or misaligned fields."""
    return SourceTables.read(spark, data_dir).per_source(
        lambda _, df: profiles.length_percentiles(df)
    )


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the domains that account for at least 1% of the valid listings, without counting every domain."""
    domains_df = with_valid_domain(
        LISTING, read_source(spark, data_dir, LISTING)
    ).select("domain")
    return find_heavy_hitters(domains_df, "domain", HEAVY_HITTER_MIN_SHARE).toDF(
        "domain", "row_estimate", "total_rows"
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many domains and phones each pair of sources shares, to evaluate them as link keys."""

    def build_sketches(source: Source, df: DataFrame) -> DataFrame:
        link_keys = {
            "domain": when(is_valid_domain(source.domain), col(source.domain)),
            "phone": null_if_empty(phone_key("phone")),
        }
        return df.agg(
            *(
                theta_sketch_agg(key, _THETA_LG_NOM_ENTRIES).alias(name)
                for name, key in link_keys.items()
            )
        )

    def build_overlap_metrics(
        link_key: str, source_a: str, source_b: str
    ) -> dict[str, str]:
        a, b = (
            f"first({link_key}) FILTER (WHERE source = '{source}')"
            for source in (source_a, source_b)
        )
        sketch_exprs = {
            "size_a": a,
            "size_b": b,
            "size_union": f"theta_union({a}, {b}, {_THETA_LG_NOM_ENTRIES})",
            "size_common": f"theta_intersection({a}, {b})",
        }
        labels = {
            "link_key": f"'{link_key}'",
            "source_a": f"'{source_a}'",
            "source_b": f"'{source_b}'",
        }
        return labels | {
            name: f"theta_sketch_estimate({expr})"
            for name, expr in sketch_exprs.items()
        }

    sketches_df = SourceTables.read(spark, data_dir).per_source(build_sketches)
    comparisons = product(("domain", "phone"), combinations(SOURCE_NAMES, 2))
    return build_summary_table(
        sketches_df,
        (build_overlap_metrics(link_key, *pair) for link_key, pair in comparisons),
    )
