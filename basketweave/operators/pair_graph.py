"""Co-occurrence graph for high-cardinality items such as products."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, monotonically_increasing_id, size

from basketweave.functions.arrays import weighted_sum
from basketweave.functions.shares import min_count
from basketweave.operators.cooccurrence import symmetrize_pairs, count_pairs_among
from basketweave.operators.joins import skew_safe_join
from basketweave.runtime.staging import Measured, materialize, written


@dataclass(frozen=True)
class GraphThresholds:
    """Thresholds that determine which item pairs become edges.

    A pair must meet both `min_freq` and `min_support`. Items individually below these thresholds
    or `min_item_freq` are pruned first, which does not affect other counts. Pairs may be
    undercounted by up to `tolerance` times the number of sets, and the threshold is lowered to
    match. Sets with more than `longest_paired` items are stored as cliques instead of pairs.
    """

    min_freq: int = 1
    min_support: float = 0.0
    min_item_freq: int = 1
    tolerance: float = 0.0
    longest_paired: int | None = None


@dataclass(frozen=True)
class PairGraph:
    """A graph with nodes (id, item, freq) and edges (lhs, rhs, freq) between IDs, with lhs < rhs.

    `total` is the number of sets, including those left empty by pruning. `cliques`, if present,
    holds (clique, id) for the members of sets that were too large to expand into pairs.
    """

    nodes: Measured
    edges: DataFrame
    total: int
    cliques: Measured | None = None

    def statistics(self) -> DataFrame:
        """Return (lhs, rhs, freq, lhs_freq, rhs_freq, total) by item name, in both directions."""
        return with_node_attributes(
            symmetrize_pairs(self.edges), self.nodes
        ).selectExpr(
            "lhs_item AS lhs",
            "rhs_item AS rhs",
            "freq",
            "lhs_freq",
            "rhs_freq",
            f"{self.total}L AS total",
        )


@dataclass(frozen=True)
class Neighbourhoods:
    """A graph materialized for message passing between co-occurring nodes, including cliques."""

    edges: DataFrame
    cliques: Measured | None

    @classmethod
    def of(cls, graph: PairGraph) -> "Neighbourhoods":
        """Materialize the edges of `graph` in both directions."""
        edges = symmetrize_pairs(graph.edges).selectExpr(
            "lhs AS target", "rhs AS id", "freq"
        )
        return cls(written(edges), graph.cliques)

    def flows(self, vectors: Measured, vector_size: int) -> DataFrame:
        """Return messages (id, vector, freq) for summing each node's neighbour vectors.

        Weighting by `freq` counts a neighbour once per shared set. Each clique member receives the
        clique total minus its own vector.
        """
        edge_vectors = skew_safe_join(self.edges, vectors, ["id"], is_stored=True)
        messages = edge_vectors.selectExpr("target AS id", "vector", "freq")
        if self.cliques is None:
            return messages
        members = skew_safe_join(self.cliques.compact, vectors, ["id"], is_stored=True)
        clique_totals = members.groupBy("clique").agg(
            collect_list("id").alias("ids"),
            weighted_sum("vector", vector_size).alias("vector"),
        )
        clique_messages = clique_totals.selectExpr("explode(ids)", "vector", "1L")
        return messages.union(clique_messages).union(
            members.selectExpr("id", "vector", "-1L")
        )


def with_node_attributes(edges: DataFrame, nodes: Measured) -> DataFrame:
    """Join `nodes` (id, item, freq, ...) to both endpoints, prefixing columns with lhs_ or rhs_."""
    columns = nodes.frame.drop("id").columns
    for side in ("lhs", "rhs"):
        endpoints = nodes.select(
            f"id AS {side}", *(f"{name} AS {side}_{name}" for name in columns)
        )
        edges = skew_safe_join(edges, endpoints, [side])
    return edges


def count_node_frequencies(
    sets: DataFrame, item_names: Measured, min_freq: int
) -> Measured:
    """Return (id, item, freq) for the `item_names` (id, item) found in at least `min_freq` sets."""
    counts = (
        sets.selectExpr("explode(items) AS id")
        .groupBy("id")
        .agg(expr("count(*) AS freq"))
    )
    return materialize(
        counts.where(f"freq >= {min_freq}").join(item_names.lookup, "id")
    )


def build_pair_graph(
    sets: DataFrame, item_names: Measured, thresholds: GraphThresholds
) -> PairGraph:
    """Build the graph from the ID sets in the `items` column, given `item_names` as (id, item)."""
    staged = materialize(
        sets.select("items"), longest=expr("zeroifnull(max(size(items)))")
    )
    min_freq = max(thresholds.min_freq, min_count(thresholds.min_support, staged.rows))
    nodes = count_node_frequencies(
        staged.frame, item_names, max(min_freq, thresholds.min_item_freq)
    )

    sets_to_pair, cliques = staged.frame, None
    if (
        thresholds.longest_paired is not None
        and staged.totals["longest"] > thresholds.longest_paired
    ):
        is_large = size("items") > thresholds.longest_paired
        large_sets = staged.frame.where(is_large).withColumn(
            "clique", monotonically_increasing_id()
        )
        members = large_sets.selectExpr("clique", "explode(items) AS id")
        sets_to_pair = staged.frame.where(~is_large)
        cliques = materialize(skew_safe_join(members, nodes, ["id"], "left_semi"))

    min_edge_freq = min_freq - math.floor(thresholds.tolerance * staged.rows)
    edges = count_pairs_among(sets_to_pair, nodes, thresholds.tolerance).where(
        f"freq >= {min_edge_freq}"
    )
    return PairGraph(nodes, edges, staged.rows, cliques)
