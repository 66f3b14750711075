import random
import re
from collections import Counter

import pytest

from firmweave.llm.jobs import cut_repeated_passages
from firmweave.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    assert_reserved_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_reserved_columns,
)
from tests.tables import to_multiset

PASSAGE = generate_text("passage", 4)


def reference_span_removal(texts: dict[int, str]) -> Counter:
    """Remove duplicate spans by brute force, checking every sentence window in document ID order."""
    seen, result = set(), Counter()
    for doc_id, text in sorted(texts.items()):
        segments = re.findall(
            r"""(?s).*?(?:[.!?]["')\]]*\s+|\n\s*|\Z)""", text, re.ASCII
        )
        sentence_indices = [
            index for index, segment in enumerate(segments) if segment.split()
        ]
        sentences = [segments[index].split() for index in sentence_indices]

        def meets_min_length(window: list[list[str]]) -> bool:
            return sum(map(len, window)) >= (15 if len(window) >= 3 else 25)

        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, min(start + 17, len(sentences) + 1)):
                window = sentences[start:stop]
                if meets_min_length(window) and not (
                    meets_min_length(window[1:]) and meets_min_length(window[:-1])
                ):
                    span_text = " ".join(
                        word for sentence in window for word in sentence
                    )
                    removed_indices.update(
                        sentence_indices[start:stop] if span_text in seen else ()
                    )
                    seen.add(span_text)
        result[
            doc_id,
            "".join(
                segment
                for index, segment in enumerate(segments)
                if index not in removed_indices
            ),
        ] += 1
    return result


def run_span_removal(spark, texts: list[str | None]) -> list[str | None]:
    return [
        row.text
        for row in sorted(
            remove_repeated_spans(documents(spark, enumerate(texts))).collect()
        )
    ]


def test_keeps_first_occurrence_and_reports_removed_spans(spark):
    prefix = "Ünïcode opens 🙂.\n"
    suffix = generate_text("after", 2)
    respaced_passage = PASSAGE.replace(" ", "  ") + "\n"
    result_df = remove_repeated_spans(
        documents(
            spark,
            [
                (2, prefix + respaced_passage + suffix),
                (1, f"{generate_text(1)} {PASSAGE}"),
            ],
        )
    )
    first, second = sorted(result_df.collect())
    start_offset = len(prefix.encode())
    assert (first.text, first.removed_bytes, first.removed_spans) == (
        f"{generate_text(1)} {PASSAGE}",
        0,
        [],
    )
    assert (second.text, second.removed_bytes) == (
        prefix + suffix,
        len(respaced_passage),
    )
    assert second.removed_spans == [
        (start_offset, start_offset + len(respaced_passage))
    ]


def test_keeps_text_below_min_span_length(spark):
    texts = [
        None,
        "",
        " \n ",
        "Yes. No. Maybe so.",
        generate_text("two sentences", 2),
    ] * 2
    assert run_span_removal(spark, texts) == texts


def test_deduplicates_intra_document_spans_and_long_sentences(spark):
    sentence = generate_text("sentence", 1, 60)
    long_text = generate_text("long", 20_000)
    texts = [
        f"{PASSAGE} {PASSAGE} {PASSAGE}",
        sentence,
        f"Own words. {sentence}",
        long_text,
        f"{long_text} Own end.",
    ]
    assert run_span_removal(spark, texts) == [
        f"{PASSAGE} ",
        sentence,
        "Own words. ",
        long_text,
        "Own end.",
    ]


@pytest.mark.parametrize("partitions", [1, 4])
def test_handles_duplicate_rows_null_ids_and_extra_columns(any_spark, partitions):
    rows = [
        (None, PASSAGE, "old"),
        *[(1, PASSAGE, "old")] * 2,
        *[(2, PASSAGE, "old")] * 2,
        (2, "Own words.", "old"),
    ]
    input_df = with_reserved_columns(
        documents(any_spark, rows, "removed_bytes string")
    ).repartition(partitions)
    result_df = remove_repeated_spans(input_df)
    assert to_multiset(result_df, "doc_id", "text") == {
        (1, PASSAGE): 2,
        (2, ""): 2,
        (2, "Own words."): 1,
        (None, ""): 1,
    }
    assert_reserved_columns_preserved(result_df)


def test_overlapping_spans_match_brute_force(any_spark):
    rng = random.Random(0)
    sentence_pool = [
        generate_text(length, 1, length) for length in (1, 1, 2, 3, 5, 8, 13, 14, 26)
    ]
    texts = {
        doc_id: "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  \n\n"])
            for _ in range(rng.randrange(14))
        )
        for doc_id in rng.sample(range(1000), 120)
    }
    assert to_multiset(
        remove_repeated_spans(documents(any_spark, texts.items())), "doc_id", "text"
    ) == reference_span_removal(texts)


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
    assert to_multiset(
        cut_repeated_passages(spark, sample_dir), "doc_id", "text"
    ) == reference_span_removal(texts)


def test_handles_empty_table_and_rejects_invalid_rule(spark):
    assert run_span_removal(spark, []) == []
    with pytest.raises(ValueError, match="min_words"):
        SpanRule(min_words=30)
