"""Tests that compare encoding and token length statistics with direct tokenizer output."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from firmweave.llm import batches, tokens
from firmweave.llm.jobs import count_tokens, vocabulary
from firmweave.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from firmweave.llm.tokens import Vocabulary, WordEncoder
from firmweave.workspace import stage
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_reserved_columns,
)
from tests.tables import to_multiset

# Synthetic fragments that hit tokenizer edge cases when combined: whitespace variants, combining marks and special tokens.
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 ​\x00",
    *"aΣİßé̈'1.🙂東가",
    "'s",
    "<|endoftext|>",
    "word",
]


def byte_vocabulary() -> Vocabulary:
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def reference_encode(vocab: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocab.path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("memo_bytes", [10_000, 2**26])
def test_word_encoder_matches_reference_token_ids(monkeypatch, memo_bytes):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", memo_bytes)
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rng = random.Random(0)
    encoder = WordEncoder(Path(vocabulary().path).read_text(encoding="utf-8"))
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(5000)
        ),
    ]
    batch = pa.array(texts)
    encoded = [
        ids
        for batch_slice in batches.slices(batch)
        for ids in encoder.encode(batch[batch_slice]).to_pylist()
    ]
    assert encoded == reference_encode(vocabulary(), texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(Path(byte_vocabulary().path).read_text(encoding="utf-8")).encode(
            pa.array(["a b"])
        )


@pytest.mark.parametrize("make_vocabulary", [vocabulary, byte_vocabulary])
def test_length_histogram_handles_edge_case_rows(spark, make_vocabulary):
    texts = [
        None,
        "",
        " ",
        "same text",
        "same text",
        "also two",
        generate_text("long", 6000),
    ]
    input_df = with_reserved_columns(
        documents(spark, [(None, text, 1) for text in texts], "length int")
    )
    expected = Counter(map(len, reference_encode(make_vocabulary(), texts)))
    assert dict(length_histogram(input_df, make_vocabulary()).collect()) == expected


def test_suffix_sums_give_exact_truncated_totals_and_quantiles(spark, sample_dir):
    lengths = sorted(
        map(
            len,
            reference_encode(
                vocabulary(), [row["text"] for row in read_sample_rows(sample_dir)]
            ),
        )
    )
    sums_df = stage(count_tokens(spark, sample_dir), "sums")

    def compute_truncation_stats(limit: int) -> tuple[int, int]:
        return sum(length > limit for length in lengths), sum(
            min(length, limit) for length in lengths
        )

    assert to_multiset(sums_df) == {
        (
            length,
            count,
            truncated_docs,
            (len(lengths) - truncated_docs) / len(lengths),
            retained_tokens,
            len(lengths),
            sum(lengths),
        ): 1
        for length, count in Counter(lengths).items()
        for truncated_docs, retained_tokens in [compute_truncation_stats(length)]
    }
    limits = [*range(300), 2048, lengths[-1] - 1, lengths[-1], 10**7]
    assert to_multiset(truncated_totals(sums_df, limits)) == {
        (limit, *compute_truncation_stats(limit)): 1 for limit in limits
    }
    probabilities = [0.001, 0.25, 0.5, 0.9995, 1]
    expected_quantiles = {
        probability: lengths[math.ceil(probability * len(lengths)) - 1]
        for probability in probabilities
    }
    assert (
        dict(length_quantiles(sums_df, probabilities).collect()) == expected_quantiles
    )


def test_empty_table(spark):
    sums_df = with_suffix_sums(length_histogram(documents(spark, []), vocabulary()))
    assert (
        sums_df.collect()
        == truncated_totals(sums_df, [8]).collect()
        == length_quantiles(sums_df, [0.5]).collect()
        == []
    )
