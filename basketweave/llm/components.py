"""Connected components of an edge list with 64-bit node ids."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, lit, min_by, xxhash64

from basketweave.kernels.batches import group_by_size
from basketweave.operators.joins import skew_safe_join
from basketweave.runtime.staging import Measured, materialize, written

LINK_COLUMNS = "node bigint, root bigint"
LINK_BYTES = 16
LINKS_PER_TASK = 1 << 20


def _link_to_min_node(links: np.ndarray) -> pa.RecordBatch:
    """Link each node in a 2 x n array of links to the smallest node in its component."""
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    root_links = pa.record_batch({"node": nodes, "root": nodes[parent]})
    return root_links.filter(nodes != nodes[parent])


def spanning_links(
    links: Iterable[np.ndarray], chunk_size: int = LINKS_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of `chunk_size` links to at most one per node, preserving connectivity."""
    for chunk in group_by_size(links, chunk_size * LINK_BYTES):
        yield _link_to_min_node(np.hstack(chunk))


def find_component_roots(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Resolve (node, root) links so that connected nodes share a root. A root may have no row.

    Uses randomized contraction: each round rehashes the nodes and merges each one into the node
    with the lowest hash among itself and its neighbours. This shrinks a graph of any shape by a
    constant factor, and small components collapse immediately. Once at most `links_per_task` links
    remain between merged nodes, a single task resolves them. High-degree nodes are salted when
    links are joined to a round's node mapping.
    """

    def reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spanning_links(
            (np.stack(batch.columns) for batch in batches), links_per_task
        )

    def relabel(
        df: DataFrame, column: str, mapping: Measured, is_stored: bool = True
    ) -> DataFrame:
        targets = mapping.select(f"node AS {column}", "root AS moved")
        joined = skew_safe_join(df, targets, [column], "left", is_stored)
        return joined.withColumn(column, coalesce("moved", column)).select(
            "node", "root"
        )

    remaining = materialize(links, written)
    mappings = []
    while remaining.rows > (links_per_task if mappings else 0):
        endpoints = remaining.frame.selectExpr("array(node, root) AS to").withColumn(
            "node", explode("to")
        )
        candidates = endpoints.select("node", explode("to").alias("choice"))
        min_hash_node = min_by("choice", xxhash64(lit(len(mappings)), "choice"))
        parents = candidates.groupBy("node").agg(min_hash_node.alias("root"))
        mappings.append(mapping := materialize(parents.where("node != root"), written))
        partly_relabelled = relabel(remaining.frame, "node", mapping)
        contracted = relabel(partly_relabelled, "root", mapping, is_stored=False).where(
            "node != root"
        )
        remaining = materialize(
            contracted.mapInArrow(reduce_links, LINK_COLUMNS), written
        )

    roots = materialize(
        remaining.frame.coalesce(1).mapInArrow(reduce_links, LINK_COLUMNS), written
    )
    for mapping in reversed(mappings):
        unmapped = roots.frame.join(mapping.select("node").lookup, "node", "left_anti")
        roots = materialize(
            relabel(mapping.frame, "root", roots).union(unmapped), written
        )
    return roots.frame
