import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from firmweave.llm.jobs import pack_documents, vocabulary
from firmweave.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from firmweave.llm.packing_plan import plan_sequences
from firmweave.operators.frames import create_local_dataframe
from firmweave.workspace import stage
from tests.llm.corpus import (
    assert_reserved_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_reserved_columns,
)
from tests.llm.test_tokens import reference_encode
from tests.tables import to_multiset

PIECE_SCHEMA = "doc_id long, piece int, length int"


def get_packed_sequences(counts: dict[int, int], capacity: int) -> list[list[int]]:
    patterns = plan_sequences(counts, capacity)
    return sorted(
        sorted(pattern.copies.elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    )


def reference_pieces(rows: list[tuple], capacity: int) -> Counter:
    encoded_docs = (
        [*token_ids, 0]
        for token_ids in reference_encode(vocabulary(), [text for _, text in rows])
    )
    return Counter(
        (doc_id, start // capacity, start, len(chunk), np.array(chunk, "<u4").tobytes())
        for (doc_id, _), token_ids in zip(rows, encoded_docs)
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    )


def count_gapless_sequences(packed_df, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_multiset(packed_df, "sequence_id", "offset", "length").elements()
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize(
    ("counts", "sequences"),
    [
        ({12: 2, 8: 2, 4: 2}, [[4, 4], [8, 12], [8, 12]]),
        ({10: 1, 9: 1, 6: 2, 5: 1, 4: 1}, [[4, 6, 10], [5, 6, 9]]),
        ({11: 1, 8: 1, 4: 1, 3: 1, 2: 1}, [[2, 3, 4, 11], [8]]),
        ({12: 1, 7: 1, 4: 1}, [[4], [7, 12]]),
        ({20: 2, 1: 41}, [[1], [1] * 20, [1] * 20, [20], [20]]),
        ({}, []),
    ],
    ids=[
        "single",
        "pairs beat best fit",
        "triple",
        "one piece is not used twice",
        "extremes",
        "nothing",
    ],
)
def test_fills_remaining_capacity_exactly_when_possible(counts, sequences):
    assert get_packed_sequences(counts, 20) == sequences


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_each_chunk_exactly_once(seed):
    rng = random.Random(seed)
    capacity = rng.randrange(1, 200)
    counts = {
        rng.randint(1, capacity): rng.choice([1, 2, 3, 50])
        for _ in range(rng.randrange(1, 40))
    }
    sequences = get_packed_sequences(counts, capacity)
    assert Counter(length for sequence in sequences for length in sequence) == counts
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)


@pytest.mark.parametrize("seed", range(5))
def test_falls_back_to_best_fit_decreasing_without_exact_fit(seed):
    lengths = [2 * n for n in random.Random(seed).choices(range(1, 40), k=300)]
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in loads if load + length <= 101), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    assert sorted(map(sum, get_packed_sequences(Counter(lengths), 101))) == sorted(
        loads
    )


def test_plan_for_trillion_chunks_has_few_patterns_and_little_padding():
    counts = {
        length: int(1e12 / length * math.exp(-(math.log(length / 600) ** 2))) + 1
        for length in range(1, 2049)
    }
    patterns = plan_sequences(counts, 2048)
    assert len(patterns) < 3 * 2048
    assert (
        sum(p.sequences for p in patterns)
        < 1.001 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_edge_case_documents_round_trip_losslessly(any_spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 31),
        (4, "a " * 32),
        (5, generate_text("long", 500)),
        (None, "no id"),
    ]
    rows += [(6, "twice over")] * 2 + [
        (doc_id, generate_text(doc_id, 1, doc_id % 7)) for doc_id in range(10, 90)
    ]
    packed_df = stage(
        pack_chunks(
            tokenize_and_chunk(
                with_reserved_columns(documents(any_spark, rows)), vocabulary(), 32
            ),
            32,
        ),
        "packed",
    )
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == reference_pieces(rows, 32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_gapless_sequences(packed_df, 32)
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(
    spark, large_spark
):
    rows = [(doc_id, 0, 1 + doc_id % 3 * (doc_id % 5), -1) for doc_id in range(200)]
    expected_df = pack_chunks(
        create_local_dataframe(spark, rows, f"{PIECE_SCHEMA}, offset int"), 10
    )
    repartitioned_df = create_local_dataframe(
        large_spark, rows[::-1], f"{PIECE_SCHEMA}, offset int"
    ).repartition(5)
    actual_df = pack_chunks(with_reserved_columns(repartitioned_df), 10)
    assert to_multiset(actual_df, *expected_df.columns) == to_multiset(expected_df)
    assert_reserved_columns_preserved(actual_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(create_local_dataframe(spark, [(1, 0, length)], PIECE_SCHEMA), 10)


def test_empty_table(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_and_chunk(documents(spark, []), vocabulary()))
        ).collect()
        == []
    )


def test_sample_data_packing_is_near_optimal(spark, sample_dir):
    chunks = reference_pieces(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)], 2048
    )
    packed_df = pack_documents(spark, sample_dir)
    expected = {
        (*metadata, zlib.crc32(token_ids)): 1 for *metadata, token_ids in chunks
    }
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_gapless_sequences(packed_df, 2048)
        <= math.ceil(sum(chunk[3] for chunk in chunks) / 2048) + 1
    )
