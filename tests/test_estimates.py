"""Tests that sketches stay within their error bounds, including on inputs too large for exact results."""

from bisect import bisect_left, bisect_right

import pytest

from firmweave.plans.estimates import (
    approx_heavy_domains,
    approx_length_quantiles,
    approx_profile_distinct,
    approx_source_overlap,
)
from firmweave.sources.catalog import SOURCES
from tests.tables import write_tables

RANGES = {
    "social": range(150_000),
    "listing": range(100_000, 300_000),
    "website": range(299_990, 300_010),
}
ROWS = {
    source.name: [
        *(
            {source.domain: f"firm{n}.test", "phone": "+" * (n % 89) + str(n // 2)}
            for n in RANGES[source.name]
        ),
        *(
            {source.domain: domain, "phone": phone}
            for domain in ("BAD", "", None)
            for phone in ("n/a", "", None)
        ),
    ]
    for source in SOURCES
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("many"), **ROWS)


def get_non_null_values(source: str, column: str) -> list[str]:
    return [row[column] for row in ROWS[source] if row.get(column) is not None]


def test_distinct_estimates(spark, data_dir):
    profile = approx_profile_distinct(spark, data_dir).collect()
    assert len(profile) == sum(len(source.columns) for source in SOURCES)
    for source, column, non_null_count, estimate in profile:
        values = get_non_null_values(source, column)
        assert (non_null_count, estimate) == (
            len(values),
            pytest.approx(len(set(values)), rel=0.03),
        )


def test_length_quantiles(spark, data_dir):
    for source, column, *quantiles, max_length in approx_length_quantiles(
        spark, data_dir
    ).collect():
        lengths = sorted(map(len, get_non_null_values(source, column)))
        assert max_length == max(lengths, default=None)
        for probability, length in zip((0.5, 0.9, 0.99), quantiles):
            if lengths:
                assert (
                    bisect_left(lengths, length) / len(lengths) <= probability + 0.005
                )
                assert (
                    bisect_right(lengths, length) / len(lengths) >= probability - 0.005
                )
            assert length in (lengths or [None])


def test_overlap_estimates(spark, data_dir):
    overlaps = approx_source_overlap(spark, data_dir).collect()
    assert len(overlaps) == 6
    for join_key, source_a, source_b, *sizes, intersection_size in overlaps:
        keys_a, keys_b = (
            {n if join_key == "domain" else n // 2 for n in RANGES[source]}
            for source in (source_a, source_b)
        )
        assert sizes == pytest.approx(
            [len(keys_a), len(keys_b), len(keys_a | keys_b)], rel=0.02
        )
        assert intersection_size == pytest.approx(
            len(keys_a & keys_b), abs=0.02 * len(keys_a | keys_b)
        )


def test_finds_heavy_hitter_domains_regardless_of_row_position(spark, tables):
    domains = (
        ["first.test"] * 200
        + [f"firm{n}.test" for n in range(19_400)]
        + ["light.test"] * 99
    )
    domains[200:19_600:97] = ["spread.test"] * 200
    domains += ["last.test"] * (20_000 - len(domains))
    for batch in (domains[:7000], domains[7000:] + ["BAD"] * 5000):
        data_dir = tables(listing=[{"domain": domain} for domain in batch])
    assert sorted(approx_heavy_domains(spark, data_dir).collect()) == [
        ("first.test", 200, 20_000),
        ("last.test", 301, 20_000),
        ("spread.test", 200, 20_000),
    ]
