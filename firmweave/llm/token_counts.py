"""Exact token statistics computed from a histogram of document lengths in tokens.

The corpus is tokenized once, and each task shuffles only its counts per length. A corpus of T tokens has at most
sqrt(2 T) + 1 distinct lengths, so all downstream queries run on a small table.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
)

from firmweave.llm.batches import slices
from firmweave.llm.tokens import Vocabulary


def length_histogram(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the ``documents`` for each distinct ``length`` of ``text`` in tokens.

    Null and empty texts have length 0. Long texts are not truncated, duplicate rows are each counted, and other
    columns are ignored. Empty input produces no rows.
    """
    encoder = vocabulary.broadcast(documents_df.sparkSession)

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        lengths = [
            encoder.value.encode(texts[chunk]).value_lengths()
            for chunk in slices(texts)
        ]
        return pa.concat_arrays(lengths).cast(pa.int64())

    lengths_df = documents_df.select(count_tokens("text").alias("length"))
    return lengths_df.groupBy("length").agg(count("*").alias("documents"))


def with_suffix_sums(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics to each histogram row, treating its ``length`` as the context limit.

    Returns:
        The histogram plus ``longer_documents``, the number of documents that would be truncated; ``quantile``, the
        fraction that fit; ``truncated_tokens``, the corpus size after truncation; ``total_documents`` and
        ``total_tokens``. Up to the next row's length, each one-token increase in the limit adds ``longer_documents``
        to ``truncated_tokens``.
    """
    length_desc_window = Window.orderBy(desc("length"))
    longer_window = length_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = length_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    document_sum = F.sum("documents")
    token_sum = F.sum(col("length") * col("documents"))
    suffix_sums_df = histogram_df.select(
        "length",
        "documents",
        coalesce(document_sum.over(longer_window), lit(0)).alias("longer_documents"),
        coalesce(token_sum.over(longer_window), lit(0)).alias("longer_tokens"),
        document_sum.over(full_window).alias("total_documents"),
        token_sum.over(full_window).alias("total_tokens"),
    )
    return suffix_sums_df.selectExpr(
        "length",
        "documents",
        "longer_documents",
        "(total_documents - longer_documents) / total_documents AS quantile",
        "total_tokens - longer_tokens + length * longer_documents AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def truncated_totals(suffix_sums_df: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``longer_documents`` and ``truncated_tokens`` for each ``context_limit`` from the suffix sums."""
    # Each row covers the limits in [previous length, length). The last row also covers all higher limits.
    ranges_df = suffix_sums_df.withColumn(
        "previous", lag("length", default=0).over(Window.orderBy("length"))
    )
    limits_in_range = F.filter(
        lit(sorted(set(limits))).cast("array<long>"),
        lambda limit: (limit >= col("previous"))
        & ((limit < col("length")) | (col("longer_documents") == 0)),
    )
    truncated_count_sql = "IF(context_limit < length, longer_documents + documents, 0)"
    return ranges_df.withColumn("context_limit", explode(limits_in_range)).selectExpr(
        "context_limit",
        f"{truncated_count_sql} AS longer_documents",
        f"truncated_tokens - (length - context_limit) * {truncated_count_sql} AS truncated_tokens",
    )


def length_quantiles(
    suffix_sums_df: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return, for each ``share``, the smallest observed ``length`` that fits at least that fraction of documents."""
    covered_probabilities = F.filter(
        lit([float(p) for p in probabilities]), lambda p: p <= col("quantile")
    )
    candidates_df = suffix_sums_df.select(
        explode(covered_probabilities).alias("share"), "length"
    )
    return candidates_df.groupBy("share").agg(F.min("length").alias("length"))
