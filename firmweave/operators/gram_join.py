"""Similarity self-join of texts on the Jaccard similarity of their character trigrams.

MinHash LSH bands assign similar texts to shared blocks. Two lossless filters then keep the cost linear:

- Prefix filter: a skewed block, such as the branches of a chain with one long name, is split by its texts'
  rarest trigrams (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007).
- Bitmap filter: a 64-bit bitmap of each text's trigrams prunes most false positives before the texts
  are joined back in (Sandes, Teodoro and Melo, "Bitmap filter", 2017).

The remaining candidates are verified by computing their exact similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    length,
    monotonically_increasing_id,
)

from firmweave.functions.arrays import let
from firmweave.functions.minhash import trigram_sketch
from firmweave.functions.similarity import GRAM_LENGTH, jaccard, trigrams
from firmweave.operators.blocking import divide_blocks
from firmweave.operators.frames import evaluate_once
from firmweave.operators.skew import skew_aware_join, look_up, ensure_parallelism
from firmweave.workspace import stage, stage_unless_small

# Keeps floating-point error from tightening a bound.
_FLOAT_TOLERANCE = 1e-9


def find_similar_texts(
    texts: DataFrame, min_similarity: float, recall: float = 0.99
) -> DataFrame:
    """Return similar ``text`` pairs as (``text_a``, ``text_b``, ``similarity``), with ``text_a < text_b``.

    Args:
        min_similarity: The minimum Jaccard similarity of the two trigram sets.
        recall: The probability of finding a pair right at the threshold. It is higher for more similar pairs.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError(
            "The similarity and the recall must lie strictly between 0 and 1."
        )
    sketches = stage(_sketch_distinct_texts(texts, min_similarity, recall), "texts")
    scored_df = _score_candidate_pairs(
        _find_candidate_pairs(sketches, min_similarity), sketches
    )
    return scored_df.where(col("similarity") >= min_similarity)


def _sketch_distinct_texts(
    texts: DataFrame, min_similarity: float, recall: float
) -> DataFrame:
    """Return each distinct ``text`` with an ``id`` and its sketch columns."""
    distinct_df = ensure_parallelism(
        texts.where(length("text") >= GRAM_LENGTH).select("text").distinct(), "text"
    )
    # Sort so that IDs are deterministic across task retries.
    indexed_df = distinct_df.sortWithinPartitions("text").withColumn(
        "id", monotonically_increasing_id()
    )
    sketch = trigram_sketch("text", min_similarity, recall)
    return indexed_df.withColumn("sketch", sketch).select("id", "text", "sketch.*")


def _find_candidate_pairs(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct ID pairs (``a``, ``b``) that share a block and pass both filters."""
    pairs, skewed_df = divide_blocks(
        sketches.selectExpr("id", "size", "bitmap", "explode(blocks) AS block")
    )
    if not skewed_df.isEmpty():
        pairs = pairs.unionByName(
            _find_pairs_in_skewed_blocks(skewed_df, sketches, min_similarity)
        )
    # Each differing bit implies a trigram that occurs in only one of the two texts.
    max_diff_ratio = (1 - min_similarity) / (1 + min_similarity) + _FLOAT_TOLERANCE
    candidates = pairs.where(
        f"bit_count(a.bitmap ^ b.bitmap) <= {max_diff_ratio}D * (a.size + b.size)"
    )
    return candidates.selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    ).distinct()


def _find_pairs_in_skewed_blocks(
    members: DataFrame, sketches: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the member pairs (``a``, ``b``) that share both a block and one of their rarest trigrams.

    With trigrams sorted rarest first, a qualifying pair overlaps enough that its rarest shared trigram must
    fall within a prefix of both lists. A shorter prefix suffices for the text with fewer trigrams.
    """
    texts = (
        members.groupBy("id")
        .agg(collect_list("block").alias("blocks"))
        .join(sketches.drop("blocks"), "id")
    )
    ranked_df = stage(_with_grams_by_frequency(texts), "ranked-grams")

    def explode_prefixes(alias: str, min_overlap_ratio: float) -> DataFrame:
        prefix = f"slice(grams, 1, int(size * {1 - min_overlap_ratio + _FLOAT_TOLERANCE}D) + 1)"
        grams_df = ranked_df.selectExpr(
            f"struct(id, size, bitmap) AS {alias}",
            "blocks",
            f"explode({prefix}) AS gram",
        )
        return grams_df.withColumn("block", explode("blocks")).selectExpr(
            alias, "xxhash64(block, gram) AS part"
        )

    smaller = explode_prefixes("a", 2 * min_similarity / (1 + min_similarity))
    larger = explode_prefixes("b", min_similarity)
    return (
        skew_aware_join(smaller, larger, ["part"])
        .where("(a.size, a.id) < (b.size, b.id)")
        .drop("part")
    )


def _with_grams_by_frequency(texts: DataFrame) -> DataFrame:
    """Replace each ``text`` with its ``grams``, sorted by ascending document frequency."""
    texts = stage(texts.withColumn("grams", trigrams("text")).drop("text"), "crowd")
    grams = texts.selectExpr("id", "explode(grams) AS gram")
    counts_df = look_up(
        grams,
        stage_unless_small(grams.groupBy("gram").count(), "gram-counts"),
        ["gram"],
    )
    sorted_grams = counts_df.groupBy("id").agg(
        expr("sort_array(collect_list(struct(count, gram))).gram AS grams")
    )
    return texts.drop("grams").join(sorted_grams, "id")


def _score_candidate_pairs(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Join both texts onto each candidate pair and compute their exact Jaccard similarity."""
    for side in "ab":
        text_df = sketches.selectExpr(f"id AS {side}", f"text AS text_{side}")
        candidates = skew_aware_join(
            stage_unless_small(candidates, "candidates"), text_df, [side]
        )
    similarity = let(
        array(trigrams("text_a"), trigrams("text_b")),
        lambda grams: jaccard(grams[0], grams[1]),
    )
    return candidates.select(
        least("text_a", "text_b").alias("text_a"),
        greatest("text_a", "text_b").alias("text_b"),
        evaluate_once(similarity).alias("similarity"),
    )
