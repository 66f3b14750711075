"""Rankings, lookup tables and data quality reports over the fused records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    when,
)

from firmweave.functions.keys import category_keys
from firmweave.functions.text import fold
from firmweave.operators.frames import sql
from firmweave.operators.ranking import number_rows, sort_evenly, top_per_group
from firmweave.operators.sampling import sample_per_group
from firmweave.plans.fusion import VALUE_COLUMNS, fused_companies

COMPANIES_PER_SEGMENT = 10
SAMPLE_PER_SCORE = 20

_AREA_COLUMNS = ("country", "region")


def get_ranking_order() -> list[Column | str]:
    """Return the sort order for fused records: score descending, with text columns as deterministic tiebreakers."""
    return [desc("score"), "domain", *VALUE_COLUMNS]


def get_best_record_per_domain(fused_df: DataFrame) -> DataFrame:
    """Return each domain's highest-scoring fused record, with the domain's record count in ``records``."""
    best_expr = f"min(struct(-score AS rank, struct({', '.join(VALUE_COLUMNS)}) AS record)) AS best"
    best_df = fused_df.groupBy("domain").agg(*sql(best_expr, "count(*) AS records"))
    return best_df.selectExpr(
        "domain", "best.record.*", "-best.rank AS score", "records"
    )


def count_by_score_threshold(fused_df: DataFrame) -> DataFrame:
    """Count the records at each ``score``, and the cumulative records and domains at or above it.

    A domain passes every threshold up to its highest score, so it is counted once, at that score. Both
    unpartitioned windows run over one row per score, which is only a few dozen rows.
    """
    per_domain_df = fused_df.groupBy("domain", "score").count()
    flagged_df = per_domain_df.withColumn(
        "is_best", col("score") == F.max("score").over(Window.partitionBy("domain"))
    )
    per_score_df = flagged_df.groupBy("score").agg(
        F.sum("count").alias("records"), count_if("is_best").alias("domains")
    )
    cumulative_window = Window.orderBy(desc("score"))
    cumulative_records = F.sum("records").over(cumulative_window)
    return per_score_df.select(
        "score",
        "records",
        cumulative_records.alias("records_kept"),
        (cumulative_records / F.sum("records").over(Window.partitionBy())).alias(
            "share_kept"
        ),
        F.sum("domains").over(cumulative_window).alias("domains_kept"),
    )


def summarize_quality_by_area(fused_df: DataFrame) -> DataFrame:
    """Compute counts and the mean and median score per region, per country and overall.

    The exact median is derived from a score histogram, which avoids collecting all of an area's records.
    """
    area_window = Window.partitionBy(*_AREA_COLUMNS)
    reaches_median = 2 * F.sum("records").over(area_window.orderBy("score")) >= F.sum(
        "records"
    ).over(area_window)
    rollup_level = (
        when(isnull("country"), "all")
        .when(isnull("region"), "country")
        .otherwise("region")
    )
    return (
        _build_area_histograms(fused_df)
        .withColumn("reaches_half", reaches_median)
        .groupBy(*_AREA_COLUMNS)
        .agg(
            F.sum("records").alias("records"),
            F.sum("domains").alias("domains"),
            F.sum("with_phone").alias("with_phone"),
            (F.sum(col("score") * col("records")) / F.sum("records")).alias(
                "mean_score"
            ),
            F.min(when(col("reaches_half"), col("score"))).alias("median_score"),
        )
        .select(rollup_level.alias("level"), "*")
    )


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all fused records by descending score."""
    return sort_evenly(fused_companies(spark, data_dir), get_ranking_order())


def ranked_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fused record a 1-based row number by descending score."""
    return number_rows(fused_companies(spark, data_dir), get_ranking_order())


def best_record_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with exactly one fused record per domain."""
    return get_best_record_per_domain(fused_companies(spark, data_dir))


def top_companies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring domains per country and category."""
    candidates_df = (
        best_record_per_domain(spark, data_dir)
        .withColumns(
            {
                "country_key": fold("country"),
                "category_key": explode(category_keys("category")),
            }
        )
        .where("country_key <> ''")
    )
    segment_keys = ["country_key", "category_key"]
    top_df = top_per_group(
        candidates_df, segment_keys, [desc("score"), "domain"], COMPANIES_PER_SEGMENT
    )
    return top_df.select(*segment_keys, "position", "domain", "name", "phone", "score")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records and domains would be retained at each score threshold."""
    return count_by_score_threshold(fused_companies(spark, data_dir))


def quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and scores of the fused records by region, by country and overall."""
    return summarize_quality_by_area(fused_companies(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of twenty fused records per score to manually check whether scores reflect accuracy."""
    return sample_per_group(
        fused_companies(spark, data_dir), ["score"], SAMPLE_PER_SCORE
    )


def _build_area_histograms(fused_df: DataFrame) -> DataFrame:
    """Return ``records`` and ``with_phone`` counts per area and score, plus one ``domains`` count row per area.

    Grouping sets aggregate by score and by domain in one pass, so the fused records are computed only once.
    """
    grouping_sets = [
        (*area, key)
        for area in (_AREA_COLUMNS, _AREA_COLUMNS[:1], ())
        for key in ("score", "domain")
    ]
    return (
        fused_df.withColumns({column: fold(column) for column in _AREA_COLUMNS})
        .groupingSets(grouping_sets, *_AREA_COLUMNS, "score", "domain")
        .agg(*sql("count(*) AS records", "count_if(phone <> '') AS with_phone"))
        .groupBy(*_AREA_COLUMNS, "score")
        .agg(
            count("domain").alias("domains"),
            expr("sum(IF(score IS NULL, 0, records)) AS records"),
            expr("sum(IF(score IS NULL, 0, with_phone)) AS with_phone"),
        )
    )
