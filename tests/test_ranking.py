"""Tests for row numbering, ordered group scans and sampling."""

import random
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import col, desc, explode, lit, rand

from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.ranking import number_rows, scan_groups, top_per_group
from firmweave.operators.sampling import sample_per_group
from firmweave.plans.fusion import FUSED_COLUMNS, fused_companies
from firmweave.plans.reports import SAMPLE_PER_SCORE, review_sample, sort_by_score
from tests.tables import to_multiset


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 3000, 1, 5).selectExpr("IF(id % 3 = 0, 500, id % 997) AS v")
    numbered_rows = sorted(number_rows(df, [desc("v")]).collect())
    assert numbered_rows == list(
        enumerate(sorted((row.v for row in df.collect()), reverse=True), 1)
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], [desc("id")], 2
    )
    assert sorted(top_df.collect()) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


def test_scan_groups_matches_sequential_scan(any_spark):
    rng = random.Random(0)
    groups = {
        key: rng.choices([None, 1, 2], k=size)
        for key, size in enumerate([400, 1, 150, 2, 3])
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    scanned_df = scan_groups(
        create_local_dataframe(
            any_spark, rng.sample(rows, len(rows)), "k int, place int, v int"
        ),
        keys=["k"],
        order=["place"],
        running_counts={"ones": col("v") == 1},
        next_values={"following": col("v")},
    )
    assert to_multiset(scanned_df, "k", "place", "ones", "following") == Counter(
        (key, *scan_values)
        for key, values in groups.items()
        for scan_values in zip(
            range(len(values)),
            accumulate(value == 1 for value in values),
            [*values[1:], None],
        )
    )


def test_sample_per_group_samples_rows_uniformly(spark):
    value_counts = {"many": 30, "some": 6, "pair": 2, "one": 1, None: 1}
    value_col = explode(
        lit([value for value, count in value_counts.items() for _ in range(count)])
    ).alias("v")
    sampled_df = sample_per_group(
        spark.range(4000).select("id", value_col), ["id"], size=4
    )
    assert set(to_multiset(sampled_df, "population", "weight")) == {(40, 10.0)}
    for (value,), count in to_multiset(sampled_df, "v").items():
        expected = 4000 * 4 * value_counts[value] / 40
        assert abs(count - expected) < 4 * expected**0.5


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(500).selectExpr("id % 3 AS k", "id % 100 AS v")
    shuffled_df = df.orderBy(rand(1)).repartition(7)
    assert to_multiset(sample_per_group(df, ["k"], 5)) == to_multiset(
        sample_per_group(shuffled_df, ["k"], 5)
    )
    assert to_multiset(sample_per_group(df, ["k"], 5)) != to_multiset(
        sample_per_group(df, ["k"], 5, seed=1)
    )


def test_review_sample_is_stratified_and_weighted_to_population(spark, sample_dir):
    fused_records = to_multiset(fused_companies(spark, sample_dir))
    sample = review_sample(spark, sample_dir).collect()
    counts_by_score = Counter(record[-1] for record in fused_records.elements())
    assert Counter(row[: len(FUSED_COLUMNS)] for row in sample) <= fused_records
    assert Counter(row.score for row in sample) == {
        score: min(n, SAMPLE_PER_SCORE) for score, n in counts_by_score.items()
    }
    assert all(row.population == counts_by_score[row.score] for row in sample)
    assert abs(sum(row.weight for row in sample) - fused_records.total()) < 1e-6


def test_records_are_sorted_by_descending_score(spark, sample_dir):
    records = sort_by_score(spark, sample_dir).collect()
    assert records == sorted(records, key=lambda record: (-record.score, record))
