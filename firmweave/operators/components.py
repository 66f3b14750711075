"""Connected components by iterative graph contraction.

In each pass, every node merges into the node with the lowest hash among itself and its neighbours.
This removes a constant fraction of the nodes regardless of graph shape, so even a long chain needs only
O(log n) passes, each on a smaller table (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020).
"""

import logging
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from firmweave.operators.skew import look_up
from firmweave.sizing import FINAL_PASS_EDGES
from firmweave.workspace import stage, stage_unless_small

logger = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges (``a``, ``b``) with its ``component`` and the component ``size``.

    The component ID is the smallest node in the component.
    """
    edges = stage(edges.select("a", "b"), "edges")
    root_mappings = []
    for seed in count():
        root_mappings.append(stage(_find_merge_roots(edges, seed), "merges"))
        edges = stage(_contract_edges(edges, root_mappings[-1]), "edges")
        edge_count = edges.count()
        logger.info("Pass %d left %d edges between components.", seed + 1, edge_count)
        if edge_count <= FINAL_PASS_EDGES.of(edges.sparkSession):
            break

    roots = (
        stage(_resolve_remaining_components(edges), "roots")
        if edge_count
        else root_mappings.pop()
    )
    for root_mapping in reversed(root_mappings):
        joined_df = look_up(
            root_mapping,
            roots.selectExpr("node AS root", "root AS last_root"),
            ["root"],
        )
        roots = stage_unless_small(
            joined_df.selectExpr("node", "coalesce(last_root, root) AS root"), "roots"
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return look_up(roots, components, ["root"]).drop("root")


def _find_merge_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the ``root`` it merges into."""
    min_endpoint = f"least({', '.join(f'struct(xxhash64({seed}, {end}) AS rank, {end} AS root)' for end in 'ab')})"
    candidate_roots = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS offer"
    )
    return candidate_roots.groupBy("node").agg(expr("min(offer).root AS root"))


def _contract_edges(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its root, then drop self-loops and duplicate edges."""
    for end in "ab":
        edges = look_up(
            edges,
            root_mapping.selectExpr(f"node AS {end}", f"root AS {end}_root"),
            [end],
            "inner",
        )
    cross_edges = edges.where("a_root <> b_root")
    return cross_edges.selectExpr(
        "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
    ).distinct()


def _resolve_remaining_components(edges: DataFrame) -> DataFrame:
    """Find the remaining roots in a single task. The caller must have checked that the edge count is small."""

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges_pdf = pd.concat(batches)
        codes, nodes = pd.factorize(pd.concat([edges_pdf.a, edges_pdf.b]))
        a, b = codes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})

    return edges.coalesce(1).mapInPandas(find_roots, edges.toDF("node", "root").schema)
