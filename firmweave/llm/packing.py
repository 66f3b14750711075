"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Packing is global: chunks are counted by length, ``packing_plan`` groups the lengths into sequences, and the n-th
chunk of each length is assigned to the n-th slot of that length. The result is independent of partitioning.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmweave.llm.batches import offsets, slices
from firmweave.llm.columns import restore_columns, set_aside
from firmweave.llm.packing_plan import PackingPattern, plan_sequences
from firmweave.llm.tokens import Vocabulary
from firmweave.operators.frames import create_local_dataframe
from firmweave.workspace import stage

MAX_SEQUENCE_LENGTH = 2048

# Chunks are ranked in hash buckets of similar size. These set the target bucket count and minimum target bucket size.
_PARTS, _LEAST_PART = 2**16, 128
_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "piece int, start long, length long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, last_rank long, first_sequence long, copies long, first_offset long"


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Null or empty text produces one chunk containing only ``eos_id``. Duplicate rows each produce their own chunks,
    a null ``doc_id`` is preserved, and other columns are ignored.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
        ``ids`` (token ids encoded as little-endian uint32).
    """
    encoder = vocabulary.broadcast(documents.sparkSession)
    schema = StructType(
        [*documents.select("doc_id").schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for row_slice in slices(texts):
                columns = _build_chunk_arrays(
                    doc_ids[row_slice],
                    encoder.value.encode(texts[row_slice]),
                    capacity,
                    eos_id,
                )
                yield pa.record_batch(columns, schema.names)

    return documents.select("doc_id", "text").mapInArrow(chunk_batches, schema)


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence. Both are zero-based, with no gaps.

    The input requires ``doc_id``, ``piece`` and ``length``. Chunks of equal length are ordered deterministically by
    ``doc_id`` and ``piece``, even if null, and duplicate rows each get their own slot. Other columns are passed
    through unless they share a name with an output column. They are staged and shuffled once, so drop ``ids`` if
    only the layout is needed. Empty input produces no rows.

    Raises:
        ValueError: If a length is null or not between 1 and ``capacity``.
    """
    sort_key = struct("doc_id", "piece")
    staged = stage(
        set_aside(chunks, length=col("length").cast("long"), order=sort_key), "pieces"
    )
    # Invalid lengths are grouped under null, so at most capacity + 1 rows are collected to the driver.
    counts = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    slots = create_local_dataframe(
        chunks.sparkSession,
        _generate_slots(plan_sequences(counts, capacity)),
        _SLOT_SCHEMA,
    )
    candidate_slots = _rank_within_length(staged, counts).join(
        broadcast(slots), "length"
    )
    return restore_columns(
        candidate_slots.where("rank BETWEEN first_rank AND last_rank"),
        sequence_id=expr("first_sequence + (rank - first_rank) DIV copies"),
        offset=expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets`` in offset order."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id"))).alias("pieces")
    concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids")
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, concatenated_ids
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def _build_chunk_arrays(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> list[pa.Array]:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
    ).astype(_TOKEN_ID_DTYPE, copy=False)
    chunk_counts = token_counts // capacity + 1
    doc_index = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_index = np.arange(len(doc_index)) - offsets(chunk_counts)[doc_index]
    start = chunk_index * capacity
    length = np.minimum(token_counts[doc_index] + 1 - start, capacity)
    byte_offsets = offsets(length * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    chunk_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(doc_index),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    return [
        doc_ids.take(doc_index),
        pa.array(chunk_index, pa.int32()),
        pa.array(start),
        pa.array(length),
        chunk_bytes,
    ]


def _rank_within_length(chunks: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Rank the chunks of each length from 1. To avoid skew, frequent lengths are hashed into consecutive buckets."""
    bucket_size = max(_LEAST_PART, sum(counts.values()) / _PARTS)
    bucket_counts = (
        (length, math.ceil(count / bucket_size)) for length, count in counts.items()
    )
    bucketed = chunks.join(
        broadcast(
            create_local_dataframe(
                chunks.sparkSession, bucket_counts, "length long, parts long"
            )
        ),
        "length",
    )
    bucketed = bucketed.withColumn("part", pmod(xxhash64("order"), "parts"))
    preceding_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy("part")
    ) - F.count("*")
    # Small enough to broadcast: at most _PARTS rows plus one per distinct length.
    bucket_offsets = bucketed.groupBy("length", "part").agg(
        preceding_count.alias("earlier")
    )
    numbered = bucketed.withColumn(
        "place",
        row_number().over(Window.partitionBy("length", "part").orderBy("order")),
    )
    return numbered.join(broadcast(bucket_offsets), ["length", "part"]).withColumn(
        "rank", expr("earlier + place")
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of chunk ranks to sequences and offsets."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.copies.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ], first_sequence, copies, offset
            offset += copies * length
        first_sequence += pattern.sequences
