"""Verify groups of near-duplicate candidates by exact Jaccard similarity, without materializing a row per pair.

Overlapping groups form a region, which is partitioned into blocks of bounded size. A tile is a pair of blocks: it
receives the texts that have a candidate in the opposite block and compares them all. Every pair of texts belongs to
exactly one tile, so it is counted once.

A region with many blocks usually consists of one template with small edits. Jaccard distance satisfies the triangle
inequality, so the sets within half the maximum distance of that template (the region's core) are all linked and need no
pairwise comparison. The cost of a core is therefore linear. Only the remaining members must be compared against every
block that contains one of their candidates.

If only cluster membership is needed, a core does not have to be a clique. It then consists of every set linked to the
region's hub, the member most similar to the template, and so includes near-duplicates up to the full maximum distance.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    least,
    pmod,
    xxhash64,
)

from firmweave.llm.columns import FLOAT_TOLERANCE
from firmweave.llm.shingle_sets import (
    find_component_roots,
    intersection_sizes,
    shingle_set,
)
from firmweave.operators.components import connected_components
from firmweave.operators.membership import rows_with_keys
from firmweave.operators.ranking import top_per_group
from firmweave.operators.skew import look_up
from firmweave.sizing import ConfigThreshold, get_shuffle_partitions
from firmweave.workspace import stage

# Approximate number of shingles per block, which bounds memory usage per task.
BLOCK_SHINGLES = ConfigThreshold("spark.firmweave.blockShingles", 2**19)

# Small sets are given a minimum weight, which also bounds the number of sets per block.
_WEIGHT_SQL = "sum(greatest(size, 2048)) AS weight"
# Number of members sampled to build a template by majority vote. A poor template shrinks the core but never affects
# correctness.
_CONSENSUS_SAMPLE_SIZE = 15


def verified_links(
    texts: DataFrame,
    sets: DataFrame,
    candidates: DataFrame,
    threshold: float,
    width: int,
    count_links: bool = True,
) -> DataFrame:
    """Find all candidate pairs with Jaccard similarity of at least ``threshold``, as link counts and a spanning forest.

    Args:
        texts: Rows of ``id`` and ``text``.
        sets: One row per distinct shingle set with its ``id``, ``size``, ``copies`` and source ``text_hash``.
        candidates: Rows of ``anchor`` and ``id``. Sets with the same anchor are compared.
        count_links: If false, the forest is still complete, but ``links`` only indicates whether a set has any links.

    Returns:
        Rows of an ``id``, a ``root`` that it is connected to, and a partial ``links`` count. The partial counts for an
        id sum to the total copies of all the sets that it is linked to.
    """
    members_df = stage(_get_region_members(texts, sets, candidates), "members")
    cores_df = _find_region_cores(members_df, threshold, width, all_linked=count_links)
    flagged_df = look_up(
        members_df, cores_df.selectExpr("id", "true AS in_core"), ["id"]
    ).fillna(False, "in_core")
    blocks_df = stage(
        _assign_comparison_blocks(
            flagged_df.select("id", "region", "size", "in_core"), candidates
        ),
        "visits",
    )
    core_totals_df = cores_df.groupBy("region").agg(
        F.min("id").alias("root"), F.sum("copies").alias("documents")
    )
    core_links_df = look_up(cores_df, core_totals_df, ["region"]).selectExpr(
        "id", "root", "documents - copies AS links"
    )
    return _compare_in_tiles(
        look_up(members_df, blocks_df, ["id"], "inner"), threshold, width
    ).union(core_links_df)


def _get_region_members(
    texts: DataFrame, sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each candidate with its ``region`` and ``text``."""
    regions_df = connected_components(candidates.selectExpr("anchor AS a", "id AS b"))
    region_sets_df = look_up(
        sets,
        regions_df.selectExpr("node AS id", "component AS region"),
        ["id"],
        "inner",
    )
    metadata_df = stage(
        region_sets_df.select("id", "region", "text_hash", "size", "copies"), "regions"
    )
    joined_df = rows_with_keys(texts, metadata_df.select("id")).join(metadata_df, "id")
    return joined_df.where("xxhash64(text) = text_hash").drop("text_hash").distinct()


def _find_region_cores(
    members_df: DataFrame, threshold: float, width: int, all_linked: bool
) -> DataFrame:
    """Return the ``id``, ``region`` and ``copies`` of the core members of each large region.

    Each core is a clique if ``all_linked`` is true; otherwise it is only guaranteed to be connected.
    """
    weights_df = members_df.groupBy("region").agg(expr(_WEIGHT_SQL))
    large_regions_df = stage(
        weights_df.where(
            col("weight") > BLOCK_SHINGLES.of(members_df.sparkSession)
        ).select("region"),
        "large",
    )
    if large_regions_df.isEmpty():
        return members_df.select("id", "region", "copies").limit(0)
    sample_df = top_per_group(
        rows_with_keys(members_df, large_regions_df),
        ["region"],
        [xxhash64("id")],
        _CONSENSUS_SAMPLE_SIZE,
    )
    scored_df = _similarity_to_consensus(sample_df, members_df, width)
    min_similarity = (1 + threshold) / 2
    if not all_linked:
        hubs_df = (
            scored_df.groupBy("region")
            .agg(expr("min_by(id, struct(-likeness, id)) AS id"))
            .select("id")
        )
        scored_df = _similarity_to_consensus(
            rows_with_keys(members_df, stage(hubs_df, "hubs")), members_df, width
        )
        min_similarity = threshold
    return scored_df.where(col("likeness") + FLOAT_TOLERANCE >= min_similarity).drop(
        "likeness"
    )


def _similarity_to_consensus(
    sample_df: DataFrame, members_df: DataFrame, width: int
) -> DataFrame:
    """Compute each member's Jaccard similarity (``likeness``) to its region's template.

    The template is the set of shingles found in a majority of the region's sampled texts. Regions that are absent from
    the sample are dropped.
    """

    def build_template(sample: pa.Table) -> pa.Table:
        all_shingles = np.concatenate(
            [shingle_set(text.as_py(), width) for text in sample["text"]]
        )
        shingles, counts = np.unique(all_shingles, return_counts=True)
        return pa.table(
            {
                "region": sample["region"][:1],
                "template": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def compute_jaccard(text: pa.Scalar, template_bytes: pa.Scalar) -> float:
        shingles = shingle_set(text.as_py(), width)
        template = np.frombuffer(template_bytes.as_py(), np.uint64)
        intersection_size = len(np.intersect1d(shingles, template, assume_unique=True))
        return intersection_size / (len(shingles) + len(template) - intersection_size)

    @arrow_udf("double")
    def jaccard_udf(texts: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array(map(compute_jaccard, texts, templates), pa.float64())

    schema = members_df.select(
        "region", col("text").cast("binary").alias("template")
    ).schema
    templates_df = stage(
        sample_df.select("region", "text")
        .groupBy("region")
        .applyInArrow(build_template, schema),
        "templates",
    )
    scored_df = look_up(members_df, templates_df, ["region"], "inner").withColumn(
        "likeness", jaccard_udf("text", "template")
    )
    return stage(scored_df.select("id", "region", "copies", "likeness"), "likeness")


def _assign_comparison_blocks(
    members_df: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Assign each member that needs comparison to a ``block`` and list the blocks to compare it with (``partners``)."""
    group_keys = ["region", "in_core"]
    members_df = stage(members_df, "parts")
    weighted_df = look_up(
        members_df, members_df.groupBy(*group_keys).agg(expr(_WEIGHT_SQL)), group_keys
    )
    num_blocks = ceil(col("weight") / BLOCK_SHINGLES.of(members_df.sparkSession))
    block_id = xxhash64(*group_keys, pmod(xxhash64("id"), num_blocks))
    assigned_df = stage(
        look_up(
            candidates,
            weighted_df.select("id", "in_core", block_id.alias("block")),
            ["id"],
        ),
        "blocks",
    )
    # Core blocks are only paired with members outside the core.
    exploded_df = assigned_df.withColumn(
        "in_core", expr("explode(IF(in_core, array(false), array(false, true)))")
    )
    partner_blocks_df = exploded_df.groupBy("anchor", "in_core").agg(
        collect_set("block").alias("blocks")
    )
    grouped_members = look_up(
        assigned_df, partner_blocks_df, ["anchor", "in_core"], "inner"
    ).groupBy("id", "block")
    return grouped_members.agg(
        array_distinct(flatten(collect_list("blocks"))).alias("partners")
    )


def _compare_in_tiles(members_df: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return one row per tile and linked ``id``, with its linked document count (``links``) and component ``root``."""

    def compare_tile(
        block_pair: tuple[pa.Scalar, pa.Scalar], tile: pa.Table
    ) -> pa.Table:
        sets = [shingle_set(text.as_py(), width) for text in tile["text"]]
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = intersection_sizes(sets)
        side = (
            np.arange(len(sets))
            if block_pair[0] == block_pair[1]
            else tile["block"].to_numpy()
        )
        adjacency = (
            overlaps + FLOAT_TOLERANCE
            >= threshold * (sizes[:, None] + sizes - overlaps)
        ) & (side[:, None] != side)
        link_counts = adjacency @ tile["copies"].to_numpy()
        columns = {
            "id": tile["id"],
            "root": tile["id"].take(find_component_roots(adjacency)),
            "links": link_counts,
        }
        return pa.table(columns).filter(link_counts > 0)

    exploded_df = members_df.select(
        "id", "copies", "text", "block", explode("partners").alias("partner")
    )
    tiled_df = exploded_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    # Use a fixed partition count, because a tile's compute cost is far higher than its size in bytes suggests.
    tiles = tiled_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), "low", "high"
    ).groupBy("low", "high")
    return tiles.applyInArrow(
        compare_tile,
        members_df.selectExpr("id", "id AS root", "copies AS links").schema,
    )
