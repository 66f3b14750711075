import random
import re
import textwrap
from collections import Counter

import pytest

from firmweave.llm.jobs import find_licenses
from firmweave.llm.license_templates import TEMPLATES, LicenseTemplate
from firmweave.llm.licenses import scan_licenses
from tests.llm.corpus import (
    assert_no_python_udf_or_cross_join,
    documents,
    split_words,
    generate_text,
    word_ngrams,
    read_sample_rows,
    with_reserved_columns,
    words,
)
from tests.tables import to_multiset

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
LONG_TEMPLATES = {
    template: own
    for template in TEMPLATES
    if len(own := split_words(template.text)) >= 20
}


def reference_passages(text: str) -> set[str]:
    tokens = split_words(text)
    windows = (
        " ".join(tokens[start : start + len(template_tokens)])
        for template_tokens in LONG_TEMPLATES.values()
        for start in range(len(tokens) - 19)
        if tokens[start : start + 3] == template_tokens[:3]
    )
    return {
        text,
        *re.split(r"\n[ \t\r]*\n", text),
        *text.split("\n"),
        *re.split(r"[.!?]\s|\n", text),
        *windows,
    }


def reference_license_scan(texts: dict[int, str], min_dice: float) -> Counter:
    """Find license matches by brute force, comparing every passage with every template."""
    template_bigrams = [
        (template.license, word_ngrams(template.text, 2)) for template in TEMPLATES
    ]
    best_scores = {}
    for doc_id, text in texts.items():
        for passage in reference_passages(text):
            bigrams = word_ngrams(passage, 2)
            neg_dice, name = min(
                (-2 * len(bigrams & candidate) / (len(bigrams) + len(candidate)), name)
                for name, candidate in template_bigrams
            )
            if -neg_dice >= min_dice:
                best_scores[doc_id, name] = max(
                    -neg_dice, best_scores.get((doc_id, name), 0)
                )
    return Counter((*key, dice) for key, dice in best_scores.items())


def test_detects_notices_and_full_license_texts(spark):
    # The copyright holder is fictional.
    license_header = textwrap.indent(
        textwrap.fill(f"Copyright 2020 Quorvex. {MIT}".lower(), 50), " * "
    )
    texts = [
        license_header,
        f"{generate_text(1, 60)}\n\n{license_header}\n\n{generate_text(2, 60)}",
        f"{generate_text(3, 20_000)} Licensed under CC BY-NC 4.0. {generate_text(4)}",
        f"{generate_text(5)}\nTHIS WORK is licensed under the GNU General Public License (version 2)\nAll rights reserved",
        "Students at MIT need a license to park under the library, and all spaces are reserved.",
        *(None, "", "licensed"),
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    assert_no_python_udf_or_cross_join(matches_df)
    assert sorted(to_multiset(matches_df, "doc_id", "license").elements()) == [
        (0, "MIT"),
        (1, "MIT"),
        (2, "CC-BY-NC-4.0"),
        (3, "GPL-2.0"),
        (3, "LicenseRef-All-Rights-Reserved"),
    ]


def test_detects_multi_paragraph_licenses_in_longer_documents(spark):
    texts = [
        "\n\n".join(
            [generate_text(1, 200), *textwrap.wrap(text, 70), generate_text(2, 200)]
        )
        for _, text in LONG_TEMPLATES
    ]
    matches_df = scan_licenses(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, template.license, 1.0)
        for doc_id, template in enumerate(LONG_TEMPLATES)
    ]
    assert to_multiset(matches_df, "doc_id", "license", "dice") == Counter(expected)


def test_reports_trailing_notice_verbatim(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    matches_df = scan_licenses(
        documents(spark, [(0, f"{generate_text(1)}\n{notice}"), (1, notice)])
    )
    assert to_multiset(matches_df, "license", "passage") == {("Apache-2.0", notice): 2}


def test_size_filter_keeps_matches_at_threshold_and_ties_break_by_name(spark):
    templates = [
        LicenseTemplate(name, "a b c d e f g") for name in ("Second", "First")
    ] + [LicenseTemplate("Wordless", "?")]
    texts = ["a b c d", "a b c d e", "a b c d e f g h i j", "a b c d e f g h i j k"]
    matches_df = scan_licenses(documents(spark, enumerate(texts)), templates)
    assert sorted(matches_df.collect()) == [
        (1, "First", 0.8, texts[1]),
        (2, "First", 0.8, texts[2]),
    ]


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng, texts = random.Random(0), {}
    for doc_id, template in enumerate([*TEMPLATES, *TEMPLATES[-13:] * 5]):
        tokens = template.text.split()
        start = rng.randrange(len(tokens))
        edit_limit = len(tokens) // 2 + 1
        tokens[start : start + rng.randrange(edit_limit)] = words(
            rng, rng.randrange(edit_limit)
        )
        texts[doc_id] = " ".join(tokens)
    matches_df = scan_licenses(documents(spark, texts.items()), min_dice=min_dice)
    assert to_multiset(
        matches_df, "doc_id", "license", "dice"
    ) == reference_license_scan(texts, min_dice)


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = reference_license_scan(
        {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}, 0.8
    )
    assert (
        to_multiset(find_licenses(spark, sample_dir), "doc_id", "license", "dice")
        == expected
    )
    assert len({name for _, name, _ in expected}) == 5


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (doc_id, "Released under the MIT License.", "old")
        for doc_id in (1, 1, None, None)
    ]
    matches_df = scan_licenses(
        with_reserved_columns(documents(spark, rows, "license string"))
    )
    assert to_multiset(matches_df, "doc_id", "license") == {
        (1, "MIT"): 1,
        (None, "MIT"): 1,
    }


def test_no_documents_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [(1, MIT)]), templates=[]).collect() == []
