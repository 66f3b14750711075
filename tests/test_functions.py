"""Tests for column expressions, using synthetic edge-case values."""

import re
import unicodedata
from collections.abc import Callable, Sequence
from itertools import product

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from firmweave.functions import domains, keys, text
from firmweave.operators.frames import create_local_dataframe


def evaluate(
    spark: SparkSession, expression: Callable[[Column], Column], values: Sequence
) -> list:
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_maps_to(
    spark: SparkSession, expression: Callable[[Column], Column], cases: dict
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def evaluate_domain_validity(spark: SparkSession, values: Sequence) -> list[bool]:
    return evaluate(spark, lambda _: domains.is_valid_domain("value"), values)


def test_well_formed_domains(spark):
    typical = [
        "shop.example",
        "www.shop.co.test",
        "xn--bcher-kva.example",
        "_mail.shop.example",
        "a" * 62 + ".test",
    ]
    edge_cases = [
        "localhost",
        "192.0.2.1",
        "-abc.example",
        "abc-.example",
        "abc.example-",
    ]
    assert all(evaluate_domain_validity(spark, typical + edge_cases))


def test_malformed_domains(spark):
    empty_or_padded = [
        "",
        None,
        " shop.example",
        "shop.example.",
        "shop.example\n",
        "https://shop.example",
    ]
    invalid_labels = [
        "Shop.example",
        "a_b.test",
        "a..test",
        "-a.b.test",
        "a-.b.test",
        "bücher.test",
        "a" * 63 + ".test",
    ]
    assert set(evaluate_domain_validity(spark, empty_or_padded + invalid_labels)) == {
        False
    }


def test_domain_validation_matches_reference_regex(spark):
    fragments = ["a", "7", "-", ".", "_", "xn--", "b" * 30]
    values = [
        "".join(parts)
        for length in range(6)
        for parts in product(fragments, repeat=length)
    ]
    reference_regex = re.compile(f"(?:{domains.LABEL})*{domains.DOMAIN_SUFFIX_PATTERN}")
    assert evaluate_domain_validity(spark, values) == [
        bool(reference_regex.fullmatch(value)) for value in values
    ]


def test_domain_with_many_labels(spark):
    assert evaluate_domain_validity(
        spark, ["ab." * 50_000 + "test", "ab." * 50_000 + "!"]
    ) == [True, False]


def test_repair_domain(spark):
    repairable = [
        " Shop.EXAMPLE\t",
        "HTTPS://www.shop.example:80/a?b#c",
        "sh op.example..",
        "www.shop.example",
    ]
    unchanged = [
        "a.test",
        "n/a",
        "www.localhost",
        "NONE",
        "",
        None,
        "ftp://shop.example",
        "\N{KELVIN SIGN}iosk.example",
    ]
    assert_maps_to(
        spark, domains.repair_domain, dict.fromkeys(repairable, "shop.example")
    )
    assert_maps_to(spark, domains.repair_domain, {value: value for value in unchanged})


def test_name_words(spark):
    cases = {
        "TOOLS Acme, Ltd. acme": ["acme", "tools"],
        "A & B": ["", "a", "b"],
        "A and B": ["a", "b"],
        "Acme  ": ["acme"],
        " Acme": ["", "acme"],
        "Acme\tTools LLC": ["acmetools", "llc"],
        "Café": ["caf"],
        "東京": [""],
        "": [""],
        "  ": [],
        "Co Ltd": [],
    }
    assert_maps_to(spark, keys.name_words, cases)


def test_phone_keys(spark):
    assert_maps_to(
        spark,
        keys.phone_key,
        {"+1 (555) 0100 x7": "155501007", "007": "007", "５５５": "", "n/a": ""},
    )
    international_cases = {
        "0555 01": "28055501",
        "00281 555": "281555",
        "+280 555": "280555",
        "00": "",
    }
    assert_maps_to(
        spark,
        lambda phone: keys.international_phone_key(phone, lit("280")),
        international_cases,
    )
    assert_maps_to(
        spark,
        lambda phone: keys.international_phone_key(phone, lit(None)),
        {"0555": "0555"},
    )


def test_category_keys(spark):
    cases = {
        "Bar|\tBAR ||Café": ["bar", "café"],
        " | ": [],
        "a\xa0|a": ["a\xa0", "a"],
        "A\x00|\x1fb": ["a", "b"],
    }
    assert_maps_to(spark, keys.category_keys, cases)


def test_fold_uses_unicode_lowercasing(spark):
    values = ["İSTANBUL", "ΟΔΟΣ", "STRAßE", "ǅ", "\xa0A"]
    assert evaluate(spark, text.fold, [f"\t{value}\x00 " for value in values]) == [
        v.lower() for v in values
    ]


def test_word_normalization_matches_python(spark):
    values = [
        "Ａｃｍｅ\u3000㈱",
        "ﬁne\xa0Café™",
        "ｶﾞｽ №５",
        "x²+½ 🙂",
        "ООО «Ромашка»",
        "a\u2028b",
        "",
        " \t",
    ]
    tokenized = (
        re.split(r"[\x00-\x20]", unicodedata.normalize("NFKC", value).lower())
        for value in values
    )
    cleaned = (
        [
            "".join(c for c in token if unicodedata.category(c)[0] in "LN")
            for token in tokens
        ]
        for tokens in tokenized
    )
    assert evaluate(spark, text.words, values) == [
        list(filter(None, tokens)) for tokens in cleaned
    ]


def test_words_without_accents(spark):
    cases = {
        "Café CAFE\u0301 ｃａｆé": ["cafe"] * 3,
        "Über-Straße": ["uberstraße"],
        None: None,
    }
    assert_maps_to(spark, lambda value: text.words(value, keep_accents=False), cases)


def test_shape(spark):
    assert_maps_to(
        spark, text.shape, {"+1 (555) é-Ab": "+9 (999) é-aa", "": "", "５": "５"}
    )
