"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text is sketched once, and documents with identical shingle sets are deduplicated to one representative.
2. ``chosen_path`` generates candidate groups from those sets.
3. ``verification`` finds the true links among the candidates, returning counts and a spanning forest instead of pairs.
4. The connected components of the forest are the clusters.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from firmweave.llm.chosen_path import ChosenPathSearch
from firmweave.llm.columns import restore_columns, set_aside
from firmweave.llm.shingle_sets import set_digest, shingle_set, signature
from firmweave.llm.verification import verified_links
from firmweave.operators.components import connected_components
from firmweave.operators.frames import sql
from firmweave.operators.membership import rows_with_keys, rows_without_keys
from firmweave.operators.skew import look_up
from firmweave.workspace import ship_library, stage, stage_with_cleanup

SHINGLE_WORDS = 5


def cluster_by_jaccard(
    documents_df: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents with a self-join on the Jaccard similarity of the shingles of their full ``text``.

    Two documents are linked if their similarity is at least ``search.threshold``. Every link is verified, so there are
    no false positives. Case, punctuation and whitespace are ignored. A text shorter than one shingle is linked only to
    texts with the same words, and a text without words, such as the empty string, only to identical texts. A null text
    is never linked.

    Rows with the same ``doc_id`` count as one document; if their texts differ, one is chosen by hash. Rows with a null
    id are dropped and other columns are ignored. Empty input returns no rows.

    Args:
        count_links: If false, ``n_links`` is omitted, so near-duplicates of one original need not be compared pairwise.

    Returns:
        For each ``doc_id``, the smallest id in its cluster as ``class_id``, and ``n_links``, the number of other
        documents it is directly linked to, including exact duplicates.
    """
    spark = documents_df.sparkSession
    ship_library(spark)
    texts_df = documents_df.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches_df = stage(_compute_sketches(texts_df, shingle_words), "sketches")

    def cluster_sets() -> DataFrame:
        sets_df = stage(_deduplicate_sets(sketches_df), "sets")
        candidates_df = stage_with_cleanup(
            spark, partial(search.candidates, sets_df), "candidates"
        )
        verify = partial(
            verified_links,
            texts_df.toDF("id", "text"),
            sets_df,
            candidates_df,
            search.threshold,
            shingle_words,
            count_links,
        )
        return _assign_clusters(stage_with_cleanup(spark, verify, "forest"), sets_df)

    joined_df = look_up(
        sketches_df.select("doc_id", "digest"),
        stage_with_cleanup(spark, cluster_sets, "classes"),
        ["digest"],
    )
    clusters_df = joined_df.selectExpr(
        "doc_id", "coalesce(class, doc_id) AS class_id", "zeroifnull(links) AS n_links"
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def remove_near_duplicates(
    documents_df: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, with all its columns.

    If several rows share that id, one is kept. All rows with a null id are kept.
    """
    clusters_df = cluster_by_jaccard(
        documents_df, search, shingle_words, count_links=False
    )
    duplicate_ids_df = (
        documents_df.groupBy("doc_id").agg(count("*").alias("rows")).where("rows > 1")
    )
    affected_df = clusters_df.join(duplicate_ids_df, "doc_id", "left").where(
        "doc_id <> class_id OR rows > 1"
    )
    affected_df = stage(
        affected_df.selectExpr("doc_id", "doc_id = class_id AS stays"), "duplicates"
    )
    packed_df = set_aside(documents_df, doc_id=col("doc_id"))
    duplicate_rows_df = rows_with_keys(
        packed_df, affected_df.where("stays").select("doc_id")
    )
    deduplicated_df = duplicate_rows_df.groupBy("doc_id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return restore_columns(
        rows_without_keys(packed_df, affected_df.select("doc_id")).unionByName(
            deduplicated_df
        )
    )


def _compute_sketches(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``doc_id`` with its ``text_hash`` and its shingle set's ``digest``, ``size`` and ``signature``."""

    def sketch_text(text: str) -> tuple[str, int, bytes]:
        shingles = shingle_set(text, shingle_words)
        return set_digest(shingles), len(shingles), signature(shingles)

    @arrow_udf("digest string, size int, signature binary")
    def sketch_batch(batch: pa.Array) -> pa.Array:
        sketches = [
            sketch_text(text.as_py()) if text.is_valid else (None, None, None)
            for text in batch
        ]
        return pa.array(
            sketches,
            pa.struct(
                {"digest": pa.string(), "size": pa.int32(), "signature": pa.binary()}
            ),
        )

    sketches_df = texts_df.select(
        "doc_id",
        sketch_batch("text").alias("sketch"),
        xxhash64("text").alias("text_hash"),
    )
    deduplicated_df = sketches_df.groupBy("doc_id").agg(
        F.max(struct("sketch", "text_hash")).alias("chosen")
    )
    return deduplicated_df.select("doc_id", "chosen.text_hash", "chosen.sketch.*")


def _deduplicate_sets(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest document ``id`` and its number of ``copies``."""
    by_set = sketches_df.where("digest IS NOT NULL").groupBy(
        "digest", "size", "signature"
    )
    return by_set.agg(
        *sql(
            "min(doc_id) AS id",
            "min_by(text_hash, doc_id) AS text_hash",
            "count(*) AS copies",
        )
    )


def _assign_clusters(forest_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Return the cluster id (``class``) and ``links`` count of each ``digest`` that has exact or near duplicates."""
    components_df = connected_components(
        forest_df.selectExpr("id AS a", "root AS b")
    ).selectExpr("node AS id", "component")
    link_counts_df = look_up(
        forest_df.groupBy("id").agg(F.sum("links").alias("links")),
        components_df,
        ["id"],
    )
    duplicates_df = look_up(
        sets_df.select("id", "digest", "copies"), link_counts_df, ["id"]
    ).where("copies > 1 OR links > 0")
    return duplicates_df.selectExpr(
        "digest",
        "coalesce(component, id) AS class",
        "copies - 1 + zeroifnull(links) AS links",
    )
