"""Tests for address merging, using synthetic addresses."""

import pytest
from firmweave.plans.addresses import merge_address
from firmweave.plans.fusion import read_entities
from tests.tables import to_multiset

MILL = "12 Mill St, 00123 Elm, Northland"
OAK = "3 oak road, port ash, 00999, northland"


def test_fills_missing_fields_without_mixing_conflicting_addresses(spark, tables):
    data_dir = tables(
        listing=[
            {
                "domain": "agreed.test",
                "address": MILL,
                "raw_address": "12 Mill St, unit 4",
            },
            {"domain": "completed.test", "address": " ", "raw_address": "3 Oak Rd"},
            {"domain": "conflict.test", "raw_address": "12 Mill St"},
            {"domain": "outvoted.test", "address": MILL},
            {"domain": "street-first.test", "city": "elm"},
        ],
        social=[
            {
                "domain": "agreed.test",
                "address": "12 mill street, elm, 00123, northland",
            },
            *(
                {"domain": f"{name}.test", "address": OAK}
                for name in ("completed", "conflict", "outvoted")
            ),
            {"domain": "street-first.test", "address": OAK},
            {"domain": "columns.test", "city": "ELM ", "zip_code": "a1k 2r3"},
            {"domain": "nothing.test", "address": ""},
        ],
        website=[
            {"root_domain": "agreed.test", "main_city": "elm"},
            {"root_domain": "outvoted.test", "main_city": "Port Ash"},
            {"root_domain": "street-first.test", "main_city": "Elm"},
        ],
    )
    assert sorted(
        to_multiset(
            merge_address(spark, data_dir),
            "domain",
            "address",
            "source",
            "defined",
            "agreeing",
        )
    ) == [
        ("agreed.test", "12 Mill Street, Unit 4, 00123 Elm", "listing", 3, 3),
        ("columns.test", "A1K2R3 Elm", "social", 1, 1),
        ("completed.test", "3 Oak Road, 00999 Port Ash", "listing", 2, 2),
        ("conflict.test", "12 Mill Street", "listing", 2, 1),
        ("nothing.test", "", "", 0, 0),
        ("outvoted.test", "3 Oak Road, 00999 Port Ash", "social", 3, 2),
        ("street-first.test", "3 Oak Road, 00999 Port Ash", "social", 3, 1),
    ]


def test_matches_format_variants_and_prefers_structured_columns(spark, tables):
    data_dir = tables(
        listing=[
            {
                "domain": "quarter.test",
                "address": "4410 63 St NW, Elmton, XA X6E 5S8, Northland",
            },
            {
                "domain": "house.test",
                "address": "Rose House, 12 Mill St, 00123 Elm, Northland",
            },
            {
                "domain": "district.test",
                "address": "3 Oak Rd, Old Town, Zone 7",
                "city": "elm",
                "zip_code": "00123",
            },
        ],
        social=[
            {
                "domain": "quarter.test",
                "address": "4410 63 street nw, x6e5s8, elmton, xa, northland, hills",
            },
            {
                "domain": "house.test",
                "address": "12 Mill St Elm 00123",
                "zip_code": "n/a",
            },
        ],
    )
    assert sorted(
        to_multiset(merge_address(spark, data_dir), "domain", "address", "agreeing")
    ) == [
        ("district.test", "3 Oak Road, 00123 Elm", 1),
        ("house.test", "12 Mill Street, 00123 Elm", 2),
        ("quarter.test", "4410 63 Street NW, X6E5S8 Elmton", 2),
    ]


def test_most_sample_entities_get_complete_address(spark, sample_dir):
    merged_df = merge_address(spark, sample_dir)
    assert to_multiset(merged_df, "domain") == to_multiset(
        read_entities(spark, sample_dir), "domain"
    )
    num_complete, num_with_street = merged_df.selectExpr(
        "count_if('' NOT IN (house_number, street, postcode, city))",
        "count_if(street <> '')",
    ).first()
    assert num_complete > 0.97 * num_with_street > 0.85 * merged_df.count()
