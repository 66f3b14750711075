"""Decontamination tests using synthetic benchmark items embedded in synthetic documents."""

import random
from collections import Counter

import pytest

from firmweave.llm.decontamination import find_contamination, remove_contaminated
from firmweave.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    assert_reserved_columns_preserved,
    assert_no_python_udf_or_cross_join,
    documents,
    generate_text,
    word_ngrams,
    with_reserved_columns,
    words,
)
from tests.tables import to_multiset

BENCHMARK_ITEM = generate_text("item", 1, 14)


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id long, text string")


def test_full_and_partial_contamination_matches_brute_force(any_spark):
    rng = random.Random(0)
    prefix = words(rng, 6)
    items = [prefix * (size % 2) + words(rng, size) for size in range(12, 60)]
    texts = []
    for size in [0, 5, 50, 400, 3000] * 30:
        item = rng.choice(items)
        texts.append(
            " ".join(prefix + words(rng, size) + item[rng.randrange(len(item) // 3) :])
        )
    ngrams_by_item = [word_ngrams(" ".join(item), 5) for item in items]
    ngrams_by_doc = [word_ngrams(text, 5) for text in texts]
    expected = Counter(
        (doc_id, item_id, len(item & doc) / len(item), len(item & doc), len(item))
        for doc_id, doc in enumerate(ngrams_by_doc)
        for item_id, item in enumerate(ngrams_by_item)
        if 5 * len(item & doc) >= 4 * len(item)
    )
    benchmark_df = benchmark(any_spark, enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        documents(any_spark, enumerate(texts)), benchmark_df
    )
    assert_no_python_udf_or_cross_join(matches_df)
    assert to_multiset(matches_df) == expected
    assert 50 < len(expected) < len(texts)


def test_detects_short_item_at_end_of_long_document(spark):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", ",\n")
    tokens = BENCHMARK_ITEM.split()
    texts = [
        f"{generate_text('long', 15_000)} {reformatted_item}",
        " ".join(tokens[:12]),
        " ".join(tokens[:11]),
        None,
        "",
        "too short",
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(7, BENCHMARK_ITEM)])
    )
    assert sorted(matches_df.collect()) == [(0, 7, 1.0, 10, 10), (1, 7, 0.8, 8, 10)]


def test_handles_nulls_duplicates_and_short_texts_in_both_inputs(any_spark):
    rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (1, generate_text("clean")),
        (None, BENCHMARK_ITEM),
        (None, None),
        *[(2, "one two three four")] * 2,
    ]
    docs_df = with_reserved_columns(
        documents(
            any_spark, [*rows, (3, f"{generate_text(3, 90)} Just five words in all")]
        )
    )
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (None, "just five words in all"),
        (8, None),
        (9, ""),
        (10, "one two three four"),
    ]
    benchmark_df = with_reserved_columns(benchmark(any_spark, items))
    assert to_multiset(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    ) == {(1, 7): 1, (None, 7): 1, (3, None): 1}
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert to_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in rows if row[1] != BENCHMARK_ITEM
    )
    assert_reserved_columns_preserved(clean_df)


def test_empty_inputs_and_invalid_min_containment(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(7, BENCHMARK_ITEM)])
        ).collect()
        == []
    )
    assert remove_contaminated(
        documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
    ).collect() == [(1, BENCHMARK_ITEM)]
    with pytest.raises(ValueError, match="containment"):
        find_contamination(
            documents(spark, []), benchmark(spark, []), min_containment=0
        )
