"""Deduplicate passages across a corpus, keeping the first occurrence of each.

A span is a sequence of consecutive sentences. Every span of every document is hashed, spans are grouped by hash across
the corpus, and the sentences covered by any occurrence after the first are removed. Only hashes and offsets are
shuffled to find the duplicates.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    rank,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from firmweave.llm.batches import slices
from firmweave.llm.columns import restore_columns, set_aside
from firmweave.operators.skew import look_up
from firmweave.workspace import ship_library, stage

# A sentence ends at a newline, at terminal punctuation followed by any closing quotes or brackets and then whitespace,
# or at full-width terminal punctuation.
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*\s+|\n\s*|(?:。|！|？)\s*""".encode())
_SPAN_TYPE = pa.struct({"hash": pa.binary(), "begin": pa.int32(), "end": pa.int32()})
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SpanRule:
    """Defines which sequences of consecutive sentences count as spans.

    Attributes:
        sentences: Number of consecutive sentences in a span.
        min_words: Minimum words per span. Shorter spans would repeat by chance, so they are extended to this length,
            once forward and once backward.
        enough_words: Word count at which a sequence of fewer sentences also counts as a span.
    """

    sentences: int = 3
    min_words: int = 15
    enough_words: int = 25

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "A span needs a sentence and a word, and min_words may not exceed enough_words."
            )

    def spans(self, text: bytes) -> list[tuple[bytes, int, int]]:
        """Return each span's whitespace-normalized 128-bit hash and its begin and (exclusive) end byte offsets."""
        begins, ends, sentences, word_counts = _split_sentences(text)
        cum_words = np.array([0, *accumulate(word_counts)])
        boundaries = np.arange(len(cum_words))
        forward_stops = np.minimum(
            np.maximum(
                boundaries + self.sentences,
                cum_words.searchsorted(cum_words + self.min_words),
            ),
            cum_words.searchsorted(cum_words + self.enough_words),
        )
        backward_starts = np.maximum(
            np.minimum(
                boundaries - self.sentences,
                cum_words.searchsorted(cum_words - self.min_words, "right") - 1,
            ),
            cum_words.searchsorted(cum_words - self.enough_words, "right") - 1,
        )
        sentence_ranges = {
            *enumerate(forward_stops.tolist()),
            *zip(backward_starts.tolist(), boundaries.tolist()),
        }
        return [
            (
                xxhash.xxh3_128_digest(b" ".join(sentences[start:stop])),
                begins[start],
                ends[stop - 1],
            )
            for start, stop in sentence_ranges
            if start >= 0 and stop <= len(sentences)
        ]


def remove_repeated_spans(
    documents_df: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove from each ``text`` the sentences covered by a span that occurred earlier in the same or another document.

    Occurrences are ordered by ``doc_id`` (nulls last), then by offset. Different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document: all are returned, with the same spans removed. Null
    texts stay null, texts shorter than a span are unchanged, and a fully duplicated text retains at most whitespace.
    Empty input produces no rows.

    Returns:
        All input columns with the deduplicated ``text``, plus ``removed_bytes`` and ``removed_spans``, which replace
        any existing columns with those names. Each span's ``begin`` and ``end`` are UTF-8 byte offsets into the
        original text.
    """
    ship_library(documents_df.sparkSession)
    df = set_aside(
        documents_df, document=struct("doc_id", F.hash("text").alias("text_hash"))
    )
    ranges_df = _merge_overlapping_spans(
        _find_duplicate_spans(_extract_spans(df.select("document.*", "row.text"), rule))
    )
    # Slice by byte offset, since character offsets require scanning the text from the start.
    retained_segments_sql = """zip_with(
        array_prepend(cuts.end, 0), array_append(cuts.begin, length(bytes)),
        (begin, end) -> string(substring(bytes, begin + 1, end - begin))
    )"""
    joined_df = look_up(df, stage(ranges_df, "cuts"), ["document"]).withColumn(
        "bytes", col("row.text").cast("binary")
    )
    return restore_columns(
        joined_df,
        text=expr(
            f"IF(cuts IS NULL, row.text, array_join({retained_segments_sql}, ''))"
        ),
        removed_bytes=expr(
            "zeroifnull(aggregate(cuts, 0L, (total, cut) -> total + cut.end - cut.begin))"
        ),
        removed_spans=coalesce("cuts", array()),
    )


def _split_sentences(
    text: bytes,
) -> tuple[list[int], list[int], list[bytes], list[int]]:
    """Return the sentences' begin offsets, end offsets (after trailing whitespace), normalized text and word counts."""
    begins = []
    ends = []
    sentences = []
    word_counts = []
    begin = 0
    for end in [*(match.end() for match in _SENTENCE_END.finditer(text)), len(text)]:
        if words := text[begin:end].split():
            begins.append(begin)
            ends.append(end)
            sentences.append(b" ".join(words))
            word_counts.append(len(words))
        begin = end
    return begins, ends, sentences, word_counts


def _extract_spans(texts_df: DataFrame, rule: SpanRule) -> DataFrame:
    """Return one row per span, with ``is_repeat`` flagging duplicates found within the same batch slice."""

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[chunk] for batch in batches for chunk in slices(batch["text"])
        ):
            spans_per_text = [
                rule.spans(text)
                for text in batch["text"].fill_null("").cast(pa.binary()).to_pylist()
            ]
            span_lists = pa.array(spans_per_text, pa.list_(_SPAN_TYPE))
            doc_keys = batch.select(_DOCUMENT_KEY_COLUMNS).take(
                span_lists.value_parent_indices()
            )
            spans = pa.record_batch(
                [*doc_keys.columns, *span_lists.flatten().flatten()],
                [*_DOCUMENT_KEY_COLUMNS, *_SPAN_TYPE.names],
            )
            if len(spans):
                yield _flag_duplicate_spans(spans)

    span_schema = StructType.fromDDL(
        "hash binary, begin int, end int, is_repeat boolean"
    )
    return texts_df.mapInArrow(
        hash_spans,
        StructType([*texts_df.select(*_DOCUMENT_KEY_COLUMNS).schema, *span_schema]),
    )


def _flag_duplicate_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    distinct_spans = (
        pa.table(spans)
        .group_by(spans.schema.names, use_threads=False)
        .aggregate([])
        .combine_chunks()
    )
    sorted_spans = distinct_spans.to_batches()[0].sort_by(
        [(name, "ascending") for name in ("hash", *_DOCUMENT_KEY_COLUMNS, "begin")]
    )
    matches_previous = pc.equal(sorted_spans["hash"][1:], sorted_spans["hash"][:-1])
    return sorted_spans.append_column(
        "is_repeat", pa.concat_arrays([pa.array([False]), matches_previous])
    )


def _find_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each span.

    Known duplicates are salted to avoid skew. Even for a span that appears in a third of all documents, the unsalted
    window partition receives only one row per input slice.
    """
    salt = when(col("is_repeat"), F.hash(*_DOCUMENT_KEY_COLUMNS, "begin"))
    hash_window = Window.partitionBy("hash", "scatter").orderBy(
        asc_nulls_last("doc_id"), "text_hash", "begin"
    )
    salted_df = spans_df.withColumn("scatter", salt).drop("is_repeat")
    return salted_df.withColumn("rank", rank().over(hash_window)).where(
        "scatter IS NOT NULL OR rank > 1"
    )


def _merge_overlapping_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge each ``document``'s adjacent or overlapping duplicate spans into a sorted array of ranges, ``cuts``."""
    document_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("begin", "end")
    max_previous_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates_df.withColumn("opens", col("begin") > max_previous_end)
        .withColumn("cut", count_if("opens").over(document_window))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "cut")
        .agg(
            struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
                "range"
            )
        )
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(sort_array(collect_list("range")).alias("cuts"))
        .select(struct(*_DOCUMENT_KEY_COLUMNS).alias("document"), "cuts")
    )
