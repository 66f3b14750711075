"""Small examples with hand-computed results, covering ties, nulls and duplicates. All companies are fictional."""

from collections import Counter
from datetime import date, timedelta
from statistics import stdev

import pytest

from firmweave.jobs import all_jobs
from firmweave.plans.identifiers import IdRegistry
from firmweave.sources.catalog import LISTING, SOCIAL, WEBSITE
from firmweave.sources.feeds import read_feeds
from tests.tables import (
    START_TIME,
    to_multiset,
    to_csv_text,
    make_delivery,
    make_message,
    write_tables,
)

# Expected entities and scores:
#   a.test   three sources; all agree on the location, and two on each other field: 30 + 9 + 3 * 7 = 60
#   b.test   two entities (duplicate social record); names conflict, and only the website has a phone: 20 + 2 + 1 = 23
#   c.test   two unlinked listings (11 and 12) and a social record with only a domain (10)
#   d.test   a single website record with an empty name: 10
SOURCE_ROWS = {
    "social": [
        {
            "domain": "a.test",
            "name": "Acme Ltd",
            "categories": "Bar|Inn",
            "phone": "+1 23",
        }
        | {"country_name": "Northland", "region_name": "Hills"},
        *[{"domain": "b.test", "name": "Beta"}] * 2,
        {"domain": "c.test"},
        {"domain": "Malformed", "name": "Ignored"},
    ],
    "listing": [
        {"domain": "a.test", "name": "ACME", "category": "bar", "phone": "(123)"}
        | {"country_name": "northland", "region_name": "coast"},
        {"domain": "c.test", "name": "One"},
        {"domain": "c.test", "name": "Two", "phone": "9"},
        {},
    ],
    "website": [
        {
            "root_domain": "a.test",
            "legal_name": "",
            "site_name": "Home",
            "s_category": "Pub",
            "phone": "7",
        }
        | {"main_country": " NORTHLAND", "main_region": "Hills"},
        {
            "root_domain": "b.test",
            "legal_name": "Gamma",
            "phone": "5",
            "main_country": "Northland",
        },
        {"root_domain": "d.test", "site_name": ""},
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **SOURCE_ROWS)


@pytest.fixture
def gives(spark, example_dir, tables):
    """Return a helper that asserts a job's output (or selected columns) for the given tables or `SOURCE_ROWS`."""

    def assert_job_output(
        job_name: str, expected: list[tuple], *columns: str, **rows_by_table: list[dict]
    ) -> None:
        result_df = all_jobs()[job_name](
            spark, tables(**rows_by_table) if rows_by_table else example_dir
        ).select(*columns or ["*"])
        assert Counter(
            tuple(row.values()) for row in result_df.toArrow().to_pylist()
        ) == Counter(expected)

    return assert_job_output


def at(hour: float):
    return START_TIME + timedelta(hours=hour)


def test_row_reconciliation(gives):
    expected = [
        ("social", 5, 1, 0, 3, 1, 4),
        ("listing", 4, 1, 2, 1, 0, 3),
        ("website", 3, 0, 0, 2, 1, 4),
    ]
    gives("row_reconciliation", expected)


def test_source_overlap(gives):
    row_counts = {
        (True, True, True): 3,
        (True, False, True): 3,
        (True, True, False): 3,
        (False, False, True): 1,
    }
    gives(
        "source_overlap",
        [(*source_flags, 1, count, 0.25) for source_flags, count in row_counts.items()],
    )


def test_repeated_key_audit(gives):
    gives(
        "repeated_key_audit",
        [("a.test", 3, 2, 2, 2, 1, 6), ("b.test", 0, 0, 2, 0, 2, 2)],
        social=[{"domain": "a.test"}] * 2
        + [{"domain": "a.test", "email": ""}, {"domain": "c.test"}, {}, {}],
        listing=[{"domain": "a.test"}, {"domain": "c.test"}] * 2,
        website=[{"root_domain": "a.test"}] * 2
        + [{"root_domain": "b.test", "tld": tld} for tld in (None, "test")],
    )


def test_field_agreement(gives):
    expected_votes = [
        ("name", 1, "social", "Acme Ltd", None, 2, True),
        ("name", 2, "listing", "ACME", None, 2, False),
        ("category", 1, "social", "Bar", None, 2, True),
        ("category", 2, "listing", "bar", None, 2, False),
        ("phone", 1, "listing", "(123)", None, 2, True),
        ("phone", 2, "social", "+1 23", None, 2, False),
        ("location", 1, "website", " NORTHLAND", "Hills", 3, True),
        ("location", 2, "listing", "northland", "coast", 3, False),
        ("location", 3, "social", "Northland", "Hills", 3, False),
    ]
    gives("field_agreement", [("a.test", *vote) for vote in expected_votes])


def test_resolve_field(gives):
    def make_entity_rows(domain: str, **resolved_fields: tuple) -> list[tuple]:
        defaults = {"name": "", "category": "", "phone": "", "location": " / "}
        return [
            (domain, field, *resolved_fields.get(field, (default, "empty", 0, 0)))
            for field, default in defaults.items()
        ]

    expected = [
        ("a.test", "name", "Acme Ltd", "agreed", 3, 2),
        ("a.test", "category", "Bar", "agreed", 3, 2),
        ("a.test", "phone", "(123)", "agreed", 3, 2),
        ("a.test", "location", " NORTHLAND / Hills", "agreed", 3, 3),
        *make_entity_rows(
            "b.test", name=("Beta", "trusted", 2, 0), phone=("5", "sole", 1, 0)
        )
        * 2,
        *make_entity_rows("c.test", name=("One", "sole", 1, 0)),
        *make_entity_rows(
            "c.test", name=("Two", "sole", 1, 0), phone=("9", "sole", 1, 0)
        ),
        *make_entity_rows("c.test"),
        *make_entity_rows("d.test"),
    ]
    gives("resolve_field", expected)


def test_best_agreed_value(gives):
    # The longer name is selected. Categories and phones tie on length, so candidate order breaks the tie.
    expected = [
        ("a.test", "name", "Acme Ltd", "social", 2),
        ("a.test", "category", "Bar", "social", 2),
        ("a.test", "phone", "(123)", "listing", 2),
        ("a.test", "location", " NORTHLAND / Hills", "website", 3),
    ]
    gives("best_agreed_value", expected)


def test_priority_fallback(gives):
    gives("priority_fallback", [("b.test", "name", "Beta", "social", 2)] * 2)


def test_outvoted_values(gives):
    # The social record's second label, Inn, also lost, but is not reported because its other label won.
    outvoted = [
        ("name", "Home", "Acme Ltd"),
        ("category", "Pub", "Bar"),
        ("phone", "7", "(123)"),
    ]
    gives(
        "outvoted_values",
        [
            ("a.test", field, "website", value, chosen, 2)
            for field, value, chosen in outvoted
        ],
    )


def test_field_conflicts(gives):
    gives("field_conflicts", [("b.test", "name", "Beta", None, "Gamma", "Beta")] * 2)


def test_field_provenance(gives):
    expected = [
        ("a.test", 60, "social", "agreed", "listing", "agreed", "website", "agreed"),
        *[("b.test", 23, "social", "trusted", "website", "sole", None, "empty")] * 2,
        ("c.test", 11, "listing", "sole", None, "empty", None, "empty"),
        ("c.test", 12, "listing", "sole", "listing", "sole", None, "empty"),
        *((domain, 10, *(None, "empty") * 3) for domain in ("c.test", "d.test")),
    ]
    provenance_columns = (
        f"{field}_{suffix}"
        for field in ("name", "phone", "location")
        for suffix in ("source", "rule")
    )
    gives("field_provenance", expected, "domain", "score", *provenance_columns)


def test_source_agreement_matrix(gives):
    source_pairs = [
        ("social", "listing"),
        ("social", "website"),
        ("listing", "website"),
    ]
    counts_by_field = {
        "name": [(1, 1), (3, 0), (1, 0)],
        "category": [(1, 1), (1, 0), (1, 0)],
        "phone": [(1, 1), (1, 0), (1, 0)],
        "location": [(1, 1)] * 3,
    }
    expected = [
        (field, *pair, compared, agreeing, agreeing / compared)
        for field, counts in counts_by_field.items()
        for pair, (compared, agreeing) in zip(source_pairs, counts)
    ]
    gives("source_agreement_matrix", expected)


def test_completeness_gain(gives):
    expected = [
        ("social", "name", 4, 3, 3, 0, 0),
        ("social", "category", 4, 1, 1, 0, 1),
        ("social", "phone", 4, 1, 3, 2, 1),
        ("social", "location", 4, 1, 1, 0, 1),
        ("listing", "name", 3, 3, 3, 0, 1),
        ("listing", "category", 3, 1, 1, 0, 1),
        ("listing", "phone", 3, 2, 2, 0, 0),
        ("listing", "location", 3, 1, 1, 0, 1),
        ("website", "name", 4, 3, 3, 0, 3),
        ("website", "category", 4, 1, 1, 0, 1),
        ("website", "phone", 4, 3, 3, 0, 1),
        ("website", "location", 4, 1, 1, 0, 0),
    ]
    gives("completeness_gain", expected)


def test_score_distribution(gives):
    expected = [
        (60, 1, 1, 1),
        (23, 2, 3, 2),
        (12, 1, 4, 3),
        (11, 1, 5, 3),
        (10, 2, 7, 4),
    ]
    gives(
        "score_distribution",
        [
            (score, count, cumulative, cumulative / 7, domains)
            for score, count, cumulative, domains in expected
        ],
    )


def test_quality_rollup(gives):
    known_location_stats = (1, 1, 1, 60.0, 60)
    unknown_location_stats = (6, 3, 3, 89 / 6, 11)
    expected = [
        ("region", "northland", "hills", *known_location_stats),
        ("country", "northland", None, *known_location_stats),
        ("region", "", "", *unknown_location_stats),
        ("country", "", None, *unknown_location_stats),
        ("all", None, None, 7, 4, 4, 149 / 7, 12),
    ]
    gives("quality_rollup", expected)


def test_profile_statistics(spark, tables):
    long_value = "x" * 40
    phones = [
        "007",
        " +3 ",
        " +3 ",
        "1e1",
        "NaN",
        "1d",
        "",
        None,
        long_value,
        long_value,
        f"{long_value} ",
        "é",
    ]
    data_dir = tables(
        social=[
            *({"domain": "a.test", "phone": phone} for phone in phones),
            {"phone": "99"},
        ]
    )
    profile = {
        row[:2]: row[2:]
        for row in all_jobs()["profile_sources"](spark, data_dir).collect()
    }
    assert len(profile) == 42
    assert profile["social", "phone"] == (
        12,
        11,
        9,
        "",
        "é",
        5.75,
        pytest.approx(stdev([7, 3, 3, 10])),
    )
    assert profile["social", "name"] == (12, 0, 0, None, None, None, None)
    assert profile["listing", "name"] == (0, 0, 0, None, None, None, None)


def test_category_support(gives):
    expected = [("inn", 2, 2, 1), ("shop", 1, 3, 2), ("bar", 1, 1, 3), ("pub", 1, 1, 4)]
    gives(
        "category_support",
        [("a.test", *row) for row in expected],
        social=[
            {"domain": "a.test", "categories": "Pub|Inn|Bar|bar||"},
            {"domain": "b.test"},
            {"categories": "Bar"},
        ],
        listing=[{"domain": "a.test", "category": "Shop"}] * 3,
        website=[{"root_domain": "a.test", "s_category": " INN"}],
    )


def test_category_crosswalk(gives):
    listings = [
        ("a.test", "Bar"),
        ("b.test", "bar|Inn"),
        ("c.test", "Shop|Mall"),
        ("d.test", None),
    ]
    listings += [("e.test", "Inn")] * 2
    websites = [
        *[("a.test", "Pub")] * 2,
        ("b.test", "PUB"),
        ("c.test", "Shop"),
        ("d.test", "Pub"),
        ("e.test", "Pub"),
    ]
    expected = [("pub", "bar", 2, 2 / 3, True), ("pub", "inn", 1, 1 / 3, False)]
    gives(
        "category_crosswalk",
        [*expected, ("shop", "mall", 1, 0.5, True), ("shop", "shop", 1, 0.5, False)],
        listing=[
            {"domain": domain, "category": category} for domain, category in listings
        ],
        website=[
            {"root_domain": domain, "s_category": category}
            for domain, category in websites
        ],
    )


def test_cluster_golden_records(gives):
    # a.test scores 14 and both b.test entities score 12. c.test and d.test tie at 12.
    complete_record = {
        "domain": "a.test",
        "name": "Acme",
        "phone": "+1",
        "categories": "Bar",
    }
    complete_record |= {"country_name": "X", "region_name": "Y"}
    tied_names = {"c.test": "Gamma", "d.test": "Delta"}
    gives(
        "cluster_golden_records",
        [
            ("a.test", 2, 3, "Bar", "X", "Y", "(1)", "Beta", 14),
            ("c.test", 2, 2, "", "", "", "2", "Delta", 12),
        ],
        social=[
            complete_record,
            *[{"domain": "b.test", "name": "Beta", "phone": "(1)"}] * 2,
        ],
        website=[
            {"root_domain": domain, "site_name": name, "phone": "2"}
            for domain, name in tied_names.items()
        ],
        listing=[{"domain": "a.test", "name": "Set aside", "phone": "2"}] * 5,
    )


def test_fused_changes(gives):
    expected = [
        ("repeated.test", "changed", 2, 1, 1, 0, 11, 11),
        ("gone.test", "removed", 1, 0, 1, 0, 11, None),
        ("new.test", "added", 0, 1, 0, 1, None, 10),
    ]
    gives(
        "fused_changes",
        expected,
        social=[
            {"domain": f"{name}.test", "name": "Acme"}
            for name in ("repeated", "repeated", "gone", "same")
        ],
        social_updates=[
            *[make_message(1, 1, domain="repeated.test", name="Acme")] * 2,
            make_message(3, 2, "delete", domain="gone.test"),
            make_message(2, 2, delay=50, domain="gone.test", name="Back"),
            make_message(4, 1, domain="same.test", name="Acme", email="new"),
            make_message(5, 1, domain="new.test"),
            make_message(6, 1, "delete", domain="never.test"),
            make_message(7, 1, name="No domain"),
        ],
    )


def test_source_history(gives):
    record = {"domain": "a.test"}
    gives(
        "source_history",
        [
            ("social", 1, 1, at(1), at(1)),
            ("social", 2, 2, at(1), at(2)),
            ("social", 0, 3, at(3), None),
        ]
        + [("listing", 1, 1, at(1), None)],
        *("source", "update_id", "version", "valid_from", "valid_to"),
        social_updates=[
            make_message(2, 1, **record),
            make_message(3, 2, "delete", **record),
            make_message(0, 3, **record),
        ]
        + [make_message(1, 1, delay=9, **record)] * 2,
        listing_updates=[
            make_message(1, 1, address="1", **record),
            make_message(2, 2, **record),
        ],
    )


def test_stream_domain_quality(gives):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    gives(
        "stream_domain_quality",
        [
            ("social", first_day, 2, 1, 1, 1),
            ("social", second_day, 1, 0, 1, 0),
            ("website", first_day, 1, 0, 0, 0),
        ],
        social_updates=[
            make_message(1, 0, delay=1, domain="a.test"),
            make_message(3, 24, delay=-5, domain="Malformed"),
        ]
        + [make_message(2, 23.99, "delete", delay=1.01)] * 2,
        website_updates=[make_message(1, 0, root_domain="a.test")],
    )


def test_stream_shared_domains(gives):
    updates = [
        ("a", "1", 1),
        ("a", "2", 5),
        ("a", "2", 3),
        ("a", "3", 4),
        ("b", "1", 2),
        ("b", "2", 2),
        ("b", None, 0),
    ]
    updates += [("shared", "2", 1), ("shared", "3", 1), ("blank", "1", 1)]
    listings = [("a", "1"), ("shared", "1"), ("shared", "1"), ("blank", None)]
    gives(
        "stream_shared_domains",
        [("a.test", at(3), 3), ("b.test", at(2), 2)],
        listing=[
            {"domain": f"{name}.test", "address": address} for name, address in listings
        ],
        listing_updates=[
            make_message(n, hour, domain=f"{name}.test", address=address)
            for n, (name, address, hour) in enumerate(updates)
        ]
        + [make_message(99, 2, "delete", domain="blank.test", address="2")],
    )


def test_stream_check_against_fused(gives):
    expected = [
        (1, "a.test", "Acme Ltd", 60, True, False),
        (2, "c.test", "Two", 12, False, None),
        (3, "d.test", "", 10, None, None),
        (4, "new.test", None, None, None, None),
    ]
    messages = [
        *[make_message(1, 0, domain="a.test", name="acme", phone="7")] * 2,
        make_message(2, 0, domain="c.test", name="One", phone="n/a"),
        *(
            make_message(n, 0, domain=domain, name="Any", phone="1")
            for n, domain in enumerate(["d.test", "new.test"], 3)
        ),
        make_message(5, 0, name="No domain"),
        make_message(6, 0, "delete", domain="a.test"),
    ]
    gives(
        "stream_check_against_fused", expected, social_updates=messages, **SOURCE_ROWS
    )


def test_link_key_evaluation(gives):
    def make_review(same_place: bool | None, **value_pairs: tuple) -> dict:
        return {"same_place": same_place} | {
            f"{side}_{key}": v
            for key in value_pairs
            for side, v in zip("ab", value_pairs[key])
        }

    gives(
        "link_key_evaluation",
        [
            ("domain", 3, 3, 1, 0, 2, 1.0, 1 / 3),
            ("phone", 3, 3, 1, 1, 2, 0.5, 1 / 3),
            ("name", 1, 2, 0, 0, 3, None, 0.0),
            ("any", 5, 4, 2, 1, 1, 2 / 3, 2 / 3),
        ],
        social=[{"domain": "a.test", "name": "Acme", "phone": "1"}] * 2
        + [{"name": "東京"}, {"name": "大阪"}],
        listing=[
            {"domain": "a.test", "name": "Other"},
            {"domain": "Malformed", "phone": "+1"},
        ],
        website=[
            {"root_domain": "Malformed", "phone": "n/a"},
            {"root_domain": "b.test", "site_name": "B"},
        ],
        row_reviews=[
            make_review(True, domain=("a.test", "a.test")),
            make_review(True, phone=("+1", "(1)"), name=("A", "B")),
            make_review(True, domain=("Malformed", "Malformed"), name=("東京", "大阪")),
            *(make_review(label, phone=("2", "2")) for label in (False, None)),
        ],
    )


def test_delivered_changes_are_written_as_feeds(spark, tables, tmp_path):
    def make_social_csv(**names: str) -> str:
        return to_csv_text(
            SOCIAL,
            [{"domain": f"{key[0]}.test", "name": name} for key, name in names.items()],
        )

    data_dir = tables(
        social=[
            {"domain": "a.test", "name": "A", "city": ""},
            {"domain": "c.test", "name": "C"},
            {"domain": "c.test"},
        ]
        + [
            {"domain": "b.test", "name": "b"},
            {"domain": "b.test", "name": "B", "address": "1"},
        ],
        export_files=[
            make_delivery(9, "social", make_social_csv(a="Outdated", b="Outdated")),
            make_delivery(1, "social", make_social_csv(a="Lower id"), hour=1),
            make_delivery(
                2,
                "social",
                make_social_csv(a1="Earlier line", a2="A", b="B", c="C"),
                hour=1,
            ),
            make_delivery(
                3,
                "listing",
                to_csv_text(
                    LISTING,
                    [{"domain": "a.test", "address": address} for address in ("1", "")],
                ),
            ),
            make_delivery(
                4,
                "website",
                to_csv_text(
                    WEBSITE, [{"root_domain": "a.test"}], list(WEBSITE.columns[:-1])
                ),
            ),
        ],
    )
    for _ in range(2):
        changes_df = all_jobs()["detect_delivered_changes"](
            spark, data_dir, str(tmp_path)
        )
        assert sorted(to_multiset(changes_df.drop("delivered_at")).elements()) == [
            ("listing", "a.test", "1", 3, 0, "new", ""),
            ("social", "b.test", None, 2, 2, "changed", "address,name"),
        ]
    feeds_df = read_feeds(spark, str(tmp_path)).stacked(
        "domain", "name", keep=("change_type",)
    )
    assert to_multiset(feeds_df) == {
        ("social", "b.test", "B", "upsert"): 1,
        ("listing", "a.test", None, "upsert"): 1,
    }


def test_ids_are_stable_across_merges_and_splits(spark, tables, tmp_path):
    initial_phones = dict(zip("abcdefg", "1223334"))
    updated_phones = {"a": "2", "d": "5", "h": "6"}
    data_dir = tables(
        social=[
            {"domain": domain, "phone": phone}
            for domain, phone in initial_phones.items()
        ],
        social_updates=[
            make_message(n, 0, domain=domain, phone=phone)
            for n, (domain, phone) in enumerate(updated_phones.items())
        ]
        + [make_message(9, 0, "delete", domain="g")],
    )
    for _ in range(2):
        assert sorted(
            all_jobs()["stable_company_ids"](spark, data_dir, str(tmp_path)).collect()
        ) == [
            ("a", "1:a", "1:b", "1:b", "moved"),
            *((domain, "1:b", "1:b", "1:b", "kept") for domain in "bc"),
            ("d", "1:d", "2:d", "1:d", "moved"),
            *((domain, "1:d", "1:d", "1:d", "kept") for domain in "ef"),
            ("g", "1:g", None, None, "removed"),
            ("h", None, "2:h", None, "added"),
        ]
    registry = IdRegistry(spark, str(tmp_path))
    assert to_multiset(registry.retired.read()) == {("1:a", "1:b"): 1, ("1:g", None): 1}
    assert [registry.ids.read_batches([batch_id]).count() for batch_id in (1, 2)] == [
        7,
        7,
    ]
