"""Tests for field voting and entity scoring, using synthetic companies."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession

from firmweave.functions.text import fold
from firmweave.operators.frames import create_local_dataframe
from firmweave.operators.voting import FieldRule, resolve_fields_by_vote
from firmweave.plans.fusion import fused_companies
from firmweave.plans.rules import CATEGORY, LOCATION, NAME, PHONE, STRICT_LOCATION
from firmweave.sources.catalog import SOURCE_NAMES
from tests.tables import to_multiset

HILLS = ("northland", "hills")
COAST = ("Northland", "coast")

# Each case lists the social, listing and website candidates, then the expected value, "defined" and "similarity".
CASES = {
    NAME: [
        ("Acme", "Beta Ltd", "beta", "Beta Ltd", 3, 2),
        ("Acme", "Beta", "Gamma", "Acme", 3, 0),
        (None, "Beta", "Gamma", "Beta", 2, 0),
        (None, None, None, "", 0, 0),
        ("acme tools", "TOOLS ACME", None, "acme tools", 2, 2),
        ("Acme", "Acme ", " Acme", "Acme ", 3, 2),
        ("Ltd", "Ltd", None, "Ltd", 2, 0),
        ("A & B", "A and B", None, "A & B", 2, 0),
        ("東京", "大阪府", None, "大阪府", 2, 2),
        ("Acme🙂🙂", "Acme...", None, "Acme...", 2, 2),
        ("", "Beta", None, "", 1, 0),
        ("", "", None, "", 0, 2),
    ],
    CATEGORY: [
        ("A|B", None, None, "A|B", 1, 0),
        ("A| B", "b", None, " B", 2, 2),
        ("Bar|Bar", None, None, "Bar|Bar", 1, 0),
        ("Bar|bar", None, None, "Bar", 1, 2),
        ("Bar|bar", "BAR", "bar", "Bar", 3, 4),
        ("A|B", "B", "A", "A", 3, 2),
        ("B|A", "B", "A", "B", 3, 2),
        ("| |", " ", "|", "| |", 3, 0),
    ],
    PHONE: [
        ("+1 555", "1555", None, "+1 555", 2, 2),
        ("111", "222", "333", "222", 3, 0),
        ("+1555", "555", None, "555", 2, 0),
        ("n/a", "n/a", None, "n/a", 2, 0),
    ],
    LOCATION: [
        (HILLS, HILLS, COAST, COAST, 3, 3),
        (HILLS, ("a", "b"), ("c", "d"), HILLS, 3, 0),
        (HILLS, None, ("northland", ""), ("northland", ""), 1, 2),
        (HILLS, None, ("", "coast"), ("", "coast"), 1, 0),
        (None, None, None, ("", ""), 0, 0),
    ],
    STRICT_LOCATION: [
        (HILLS, HILLS, COAST, HILLS, 3, 2),
        (("a:b", "c"), ("a", "b:c"), None, ("a:b", "c"), 2, 0),
    ],
}


def run_vote(
    spark: SparkSession,
    rule: FieldRule,
    candidate_rows: list[tuple],
    sources: tuple[str, ...],
) -> list[tuple]:
    data_type = (
        "struct<country string, region string>" if rule.name == "location" else "string"
    )
    entities_df = create_local_dataframe(
        spark,
        candidate_rows,
        ", ".join(f"{source}_{rule.name} {data_type}" for source in sources),
    )
    return (
        resolve_fields_by_vote(entities_df, [rule])
        .select(rule.name, rule.defined, rule.similarity)
        .collect()
    )


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.name)
def test_vote_returns_expected_value_and_counts(spark, rule):
    candidate_rows = [case[:3] for case in CASES[rule]]
    expected = [case[3:] for case in CASES[rule]]
    assert run_vote(spark, rule, candidate_rows, SOURCE_NAMES) == expected


def reference_vote(candidates: tuple, separator: str | None) -> tuple[str, int, int]:
    non_null = [value for value in candidates if value is not None]
    labels = [
        label
        for value in non_null
        for label in dict.fromkeys(value.split(separator) if separator else [value])
    ]
    defined_count = sum(map(bool, non_null))
    for key, votes in Counter(
        label.strip().lower() for label in labels if label.strip()
    ).most_common(1):
        if votes > 1:
            return (
                max(
                    (label for label in labels if label.strip().lower() == key), key=len
                ),
                defined_count,
                votes,
            )
    return non_null[0] if defined_count else "", defined_count, 0


@pytest.mark.parametrize("separator", [None, "|"])
@pytest.mark.parametrize("source_count", [1, 2, 3, 6])
def test_vote_matches_reference_for_any_source_count(spark, source_count, separator):
    rng = random.Random(source_count)
    sources = tuple("abcdef"[:source_count])

    def generate_candidate() -> str | None:
        labels = rng.choices(
            ["x", "X", " x", "y", "Y  ", "z", "", " "], k=rng.choice([1, 1, 1, 2, 5])
        )
        return rng.choice([None, *["|".join(labels)] * 3])

    candidate_rows = [tuple(generate_candidate() for _ in sources) for _ in range(1500)]
    rule = FieldRule("tag", sources, key=fold, separator=separator)
    assert run_vote(spark, rule, candidate_rows, sources) == [
        reference_vote(row, separator) for row in candidate_rows
    ]


def test_long_category_list_is_not_truncated(spark):
    categories = "|".join(f"label {i}" for i in range(100_000))
    assert run_vote(
        spark, CATEGORY, [(categories, "LABEL 99999", None)], SOURCE_NAMES
    ) == [("label 99999", 2, 2)]
    assert run_vote(
        spark, CATEGORY, [(categories, categories, "LABEL 99999")], SOURCE_NAMES
    ) == [("label 99999", 3, 3)]


def test_fused_company_scores(any_spark, tables):
    location = {"country_name": "northland", "region_name": "hills"}
    website = {
        "main_country": "northland",
        "main_region": "hills",
        "s_category": "Wiring",
        "phone": "2805550101",
    }
    social = {
        "name": "Bright Spark",
        "categories": "Malls",
        "phone": "+2805550101",
        **location,
    }
    listing = {
        "name": "Bright Spark Ltd.",
        "category": "Wiring",
        "phone": "+2805550101",
        **location,
    }
    data_dir = tables(
        social=[
            *(
                {"domain": domain, **social}
                for domain in ("s.test", "sl.test", "slw.test")
            ),
            {"domain": "all.test", **social, "categories": "Wiring|Wiring|Wiring"},
            {"domain": "bare.test"},
        ],
        listing=[
            {"domain": domain, **listing}
            for domain in ("sl.test", "slw.test", "lw.test", "all.test")
        ],
        website=[
            {
                "root_domain": "slw.test",
                "legal_name": "Bright Spark Ltd",
                "site_name": "Home",
                **website,
            },
            *(
                {"root_domain": f"{name}.test", "site_name": "bright spark", **website}
                for name in ("w", "lw", "all")
            ),
        ],
    )
    assert sorted(
        to_multiset(
            fused_companies(any_spark, data_dir),
            "score",
            "domain",
            "name",
            "category",
            "phone",
        )
    ) == [
        (10, "bare.test", "", "", ""),
        (14, "s.test", "Bright Spark", "Malls", "+2805550101"),
        (14, "w.test", "bright spark", "Wiring", "2805550101"),
        (40, "sl.test", "Bright Spark Ltd.", "Malls", "+2805550101"),
        (44, "lw.test", "Bright Spark Ltd.", "Wiring", "+2805550101"),
        (64, "slw.test", "Bright Spark Ltd.", "Wiring", "+2805550101"),
        (66, "all.test", "Bright Spark Ltd.", "Wiring", "+2805550101"),
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fusion_shuffles_each_row_once_and_prunes_unused_columns(any_spark, sample_dir):
    plan = get_physical_plan(fused_companies(any_spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not any(
        term in plan for term in ("Python", "description", "raw_address", "language")
    )
