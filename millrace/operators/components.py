"""Connected components of a graph given as an edge list.

Implements the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in path length, and a node's neighbours
are only aggregated and joined, never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.operators.frames import aggregate, union_all
from millrace.operators.joins import join_lookup
from millrace.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. Root nodes are omitted.

    `edges` must have the two non-null columns `node` and `peer`.
    """
    current_edges = edges.select("node", "peer")
    current_edges = reliable_checkpoint(
        current_edges.mapInArrow(_contract_batches, current_edges.schema)
    )
    while not _is_star_forest(current_edges):
        current_edges = reliable_checkpoint(
            _small_star_step(_large_star_step(current_edges))
        )
    return current_edges.selectExpr("node", "peer AS root").distinct()


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) node pair and return the updated roots. Merged trees keep the minimum root."""
    roots = roots.copy()
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, peer), struct(peer AS node, node AS peer)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or adjacent only to its root."""
    neighbour_bounds = aggregate(
        _add_reverse_edges(edges), ["node"], lowest="min(peer)", highest="max(peer)"
    )
    return neighbour_bounds.filter("lowest < node AND lowest != highest").isEmpty()


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_peers = aggregate(edges, ["node"], lowest="min(peer)").selectExpr(
        "node AS peer", "lowest"
    )
    return join_lookup(edges, min_peers, ["peer"], "left").selectExpr(
        "node", "coalesce(lowest, peer) AS peer"
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_peers = aggregate(edges, ["node"], lowest="min(peer)")
    to_rewire = join_lookup(edges, min_peers, ["node"]).filter("peer != lowest")
    return union_all(
        [
            to_rewire.selectExpr("peer AS node", "lowest AS peer"),
            min_peers.selectExpr("node", "lowest AS peer"),
        ]
    ).distinct()


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each edge batch into a star forest with the same connectivity, to reduce distributed iterations."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        nodes = pc.unique(endpoints).sort()
        left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        roots = merge_trees(np.arange(len(nodes)), left, right)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(roots[leaves])], schema=batch.schema
        )
