"""Iterative graph algorithms over edge lists (lhs, rhs).

Each iteration is a join and an aggregation, materialized in the shared staging directory. Loops
run until convergence rather than for a fixed number of iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by, xxhash64

from basketweave.kernels.batches import flatten_lists
from basketweave.operators.cooccurrence import symmetrize_pairs
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.pair_graph import Neighbourhoods, PairGraph
from basketweave.runtime.staging import (
    Measured,
    iterate_until,
    materialize,
    broadcast_value,
)

# Floating-point products of the same confidences can differ slightly with multiplication order.
STRENGTH_TOLERANCE = 1e-12

# Used to size tasks: a search from one source traverses each rule roughly once.
RULE_STEPS_PER_TASK = 20_000


def find_strongest_chains(rules: DataFrame) -> DataFrame:
    """Compute the transitive closure of the rules (lhs, rhs, confidence).

    Returns (source, target, hops, strength), where `hops` is the shortest path length and
    `strength` is the maximum product of confidences. New or improved paths are extended by one rule
    per iteration until none remain. If the rules are small enough to broadcast, the sources are
    partitioned across tasks and each task searches locally.
    """
    edges = materialize(rules.select("lhs", "rhs", "confidence").where("lhs != rhs"))
    return (
        _find_chains_by_broadcast(edges)
        if edges.is_small
        else _find_chains_by_join(edges)
    )


def _find_chains_by_broadcast(edges: Measured) -> DataFrame:
    rules_table = edges.fetch()
    get_rules = broadcast_value(edges.frame.sparkSession, rules_table)

    def search_from_sources(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rules = get_rules()
        nodes = pa.chunked_array(
            rules["lhs"].chunks + rules["rhs"].chunks, rules[0].type
        ).unique()
        lhs, rhs = (
            pc.index_in(rules[side], nodes).to_numpy() for side in ("lhs", "rhs")
        )
        offsets = np.searchsorted(np.sort(lhs), np.arange(len(nodes) + 1)).astype(
            np.int32
        )
        out_edges = pa.ListArray.from_arrays(offsets, np.argsort(lhs))
        confidence = rules["confidence"].to_numpy()
        for source in (
            idx for batch in batches for idx in pc.index_in(batch[0], nodes).tolist()
        ):
            hops = np.full(len(nodes), -1, np.int32)
            strength = np.full(len(nodes), -1.0)
            hops[source], strength[source], frontier, depth = 0, 1.0, [source], 0
            while len(frontier):
                edge_ids = flatten_lists(out_edges.take(frontier))
                depth = depth + 1
                new_strength = strength[lhs[edge_ids]] * confidence[edge_ids]
                targets = rhs[edge_ids]
                frontier = np.unique(targets[new_strength > strength[targets]])
                np.maximum.at(strength, targets, new_strength)
                hops[frontier[hops[frontier] < 0]] = depth
            endpoints = {
                "source": pa.repeat(nodes[source], len(nodes)),
                "target": nodes,
            }
            yield pa.record_batch(
                {**endpoints, "hops": hops, "strength": strength}
            ).filter(hops > 0)

    num_sources = len(rules_table["lhs"].unique())
    num_tasks = max(
        1, min(num_sources, math.ceil(num_sources * edges.rows / RULE_STEPS_PER_TASK))
    )
    node_type = dict(edges.frame.dtypes)["lhs"]
    schema = f"source {node_type}, target {node_type}, hops int, strength double"
    return (
        edges.frame.select("lhs")
        .distinct()
        .repartition(num_tasks)
        .mapInArrow(search_from_sources, schema)
    )


def _find_chains_by_join(edges: Measured) -> DataFrame:
    next_edges = edges.select("lhs AS target", "rhs", "confidence")

    def extend_paths(paths: Measured) -> DataFrame:
        extended = skew_safe_join(
            paths.frame.where("is_new"), next_edges, ["target"], is_stored=True
        ).selectExpr(
            "source",
            "rhs AS target",
            "hops + 1 AS hops",
            "strength * confidence AS strength",
        )
        is_improved = f"max(strength) > zeroifnull(max(old_strength)) * (1 + {STRENGTH_TOLERANCE})"
        return (
            paths.frame.withColumn("old_strength", col("strength"))
            .unionByName(extended.where("source != target"), allowMissingColumns=True)
            .groupBy("source", "target")
            .agg(
                F.min("hops").alias("hops"),
                F.max("strength").alias("strength"),
                expr(f"count(old_strength) = 0 OR {is_improved}").alias("is_new"),
            )
        )

    initial_paths = edges.frame.selectExpr(
        "lhs AS source",
        "rhs AS target",
        "1 AS hops",
        "confidence AS strength",
        "true AS is_new",
    )
    closure = iterate_until(
        initial_paths,
        extend_paths,
        lambda paths: not paths.totals["new"],
        new=count_if("is_new"),
    )
    return closure.frame.drop("is_new")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the undirected edges.

    Each component is labelled by one of its nodes. Uses randomized contraction: every iteration
    rehashes the nodes, maps each to the node with the lowest hash among itself and its neighbours,
    and contracts the graph to those representatives. The expected number of iterations is
    logarithmic for any topology, and a high-degree node's edges are aggregated before the shuffle.
    """
    mappings: list[Measured] = []

    def contract_graph(graph: Measured) -> DataFrame:
        candidates = graph.compact.selectExpr(
            "lhs AS node", "explode(array(lhs, rhs)) AS choice"
        )
        representative = min_by("choice", xxhash64(lit(len(mappings)), "choice"))
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("moved"))
        )
        mappings.append(mapping)
        return (
            graph.compact.join(
                mapping.select("node AS lhs", "moved AS new_lhs").lookup, "lhs"
            )
            .join(mapping.select("node AS rhs", "moved AS new_rhs").lookup, "rhs")
            .selectExpr("new_lhs AS lhs", "new_rhs AS rhs")
            .where("lhs != rhs")
            .distinct()
        )

    symmetric_edges = symmetrize_pairs(edges.select("lhs", "rhs"))
    iterate_until(
        symmetric_edges, contract_graph, until=lambda remaining: remaining.rows == 0
    )
    if not mappings:
        return symmetric_edges.toDF("node", "component").limit(0)
    components = mappings[0].frame.toDF("node", "component")
    for mapping in mappings[1:]:
        label_lookup = mapping.select("node AS component", "moved").lookup
        components = components.join(label_lookup, "component", "left").selectExpr(
            "node", "coalesce(moved, component) AS component"
        )
    return components


def _sum_neighbour_values(
    neighbourhoods: Neighbourhoods, values: Measured
) -> DataFrame:
    """Sum each node's neighbour values, given as length-1 vectors, into (node, inflow)."""
    messages = neighbourhoods.flows(values, 1).groupBy(col("id").alias("node"))
    return messages.agg(expr("sum(freq * vector[0]) AS inflow"))


def pagerank(
    graph: PairGraph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank as (node, strength, centrality), weighting edges by co-occurrence count.

    With y = centrality / strength, PageRank is the symmetric system (S - damping W) y =
    (1 - damping) / n. The conjugate gradient method solves it in far fewer passes over the edges
    than power iteration. The error in each y is bounded by max(|residual| / strength) /
    (1 - damping). Iteration stops once this bound guarantees that every centrality is within the
    relative `tolerance`.
    """
    neighbourhoods = Neighbourhoods.of(graph)
    ones = graph.nodes.select("id", "array(1D) AS vector")
    strengths = _sum_neighbour_values(neighbourhoods, ones).selectExpr(
        "node", "bigint(inflow) AS strength"
    )
    nodes = materialize(strengths, strength=F.sum("strength"))
    if not nodes.rows:
        return nodes.frame.withColumn("centrality", lit(0.0))

    def with_matvec(state: DataFrame, size_bound: Measured) -> DataFrame:
        """Add `image`, the matrix-vector product of the system matrix and `direction`."""
        directions = size_bound.bounding(
            state.selectExpr("node AS id", "array(direction) AS vector")
        )
        inflows = _sum_neighbour_values(neighbourhoods, directions)
        matvec = expr("strength * direction") - col("inflow") * damping
        joined = inflows.join(size_bound.lookup_of(state), "node")
        return joined.withColumn("image", matvec).drop("inflow")

    def conjugate_gradient_step(state: Measured) -> DataFrame:
        totals = state.totals
        alpha = totals["energy"] / totals["curvature"]
        energy = (
            totals["energy"]
            - 2 * alpha * totals["overlap"]
            + alpha**2 * totals["spread"]
        )
        residual = col("residual") - col("image") * alpha
        direction = residual / col("strength") + col("direction") * (
            energy / totals["energy"]
        )
        y = col("y") + col("direction") * alpha
        updated = state.frame.withColumns(
            {"y": y, "residual": residual, "direction": direction}
        )
        return with_matvec(updated.drop("image"), state)

    def has_converged(state: Measured) -> bool:
        error_bound = state.totals["worst"] / (1 - damping)
        return error_bound <= tolerance * (state.totals["lowest"] - error_bound)

    y = lit(1 / nodes.totals["strength"])
    residual = (1 / nodes.rows - col("strength") * y) * (1 - damping)
    initial_state = nodes.frame.withColumns(
        {"y": y, "residual": residual, "direction": residual / col("strength")}
    )
    solution = iterate_until(
        with_matvec(initial_state, materialize(initial_state)),
        conjugate_gradient_step,
        has_converged,
        energy=expr("sum(residual * residual / strength)"),
        curvature=expr("sum(direction * image)"),
        overlap=expr("sum(residual * image / strength)"),
        spread=expr("sum(image * image / strength)"),
        worst=expr("max(abs(residual) / strength)"),
        lowest=F.min("y"),
    )
    return solution.frame.selectExpr("node", "strength", "y * strength AS centrality")
