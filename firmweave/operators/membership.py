"""Semi-join and anti-join a large table against a much smaller table of keys.

A batch of changes quickly becomes too large to broadcast, and a plain join would then shuffle the whole table
to match only a few of its rows. Instead, the keys are first loaded into a fixed-size Bloom filter. Only the
rows that pass it are shuffled and joined, and the join eliminates the false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod

from firmweave.operators.skew import key_hash, look_up
from firmweave.sizing import (
    BLOOM_FILTER_RATIO,
    BLOOM_FILTER_WORDS,
    input_bytes,
    is_small,
)

_MAY_MATCH = "_may_match"
# Each key sets three bits in one 64-bit word. Each bit position comes from six of the hash's upper bits.
_KEY_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


def rows_with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to the distinct ``keys`` on all columns of ``keys``. Nulls never match."""
    candidates = (
        split_by_bloom_filter(rows, keys)[0]
        if _should_use_bloom_filter(rows, keys)
        else rows
    )
    return look_up(candidates, keys, keys.columns, "left_semi").select(*rows.columns)


def rows_without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join ``rows`` to ``keys``, returning the complement of ``rows_with_keys``."""
    if not _should_use_bloom_filter(rows, keys):
        return look_up(rows, keys, keys.columns, "left_anti").select(*rows.columns)
    candidates, unmatched_df = split_by_bloom_filter(rows, keys)
    return unmatched_df.unionByName(
        look_up(candidates, keys, keys.columns, "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them."""
    word_index = pmod("_hash", lit(BLOOM_FILTER_WORDS.of(rows.sparkSession))).alias(
        "_word"
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", key_hash(keys.columns)).select("*", word_index)

    # The filter has at most BLOOM_FILTER_WORDS rows, regardless of the number of keys.
    bloom_filter = (
        add_hash_columns(keys)
        .groupBy("_word")
        .agg(expr(f"bit_or({_KEY_BITS}) AS _bits"))
    )
    probed_df = add_hash_columns(rows).join(broadcast(bloom_filter), "_word", "left")
    flagged_df = probed_df.select(
        *rows.columns, expr(f"(({_KEY_BITS}) & ~_bits) <=> 0 AS {_MAY_MATCH}")
    )
    return flagged_df.where(_MAY_MATCH).drop(_MAY_MATCH), flagged_df.where(
        f"NOT {_MAY_MATCH}"
    ).drop(_MAY_MATCH)


def _should_use_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    return not is_small(keys) and input_bytes(rows) >= BLOOM_FILTER_RATIO.of(
        rows.sparkSession
    ) * input_bytes(keys)
