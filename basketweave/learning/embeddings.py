"""Low-dimensional node embeddings, computed by propagating random vectors along graph edges.

Nodes that share neighbours get similar embeddings. Every shared set contributes through the same
formula, regardless of its size. Each iteration is one join and one aggregation over the edges,
whose count does not grow with the number of baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zip_with

from basketweave.functions.arrays import hashed_vector, l2_normalize, weighted_sum
from basketweave.operators.pair_graph import Neighbourhoods, PairGraph
from basketweave.runtime.staging import materialize


def embed_items(
    graph: PairGraph, dim: int = 32, iterations: int = 2, seed: int = 42
) -> DataFrame:
    """Return (id, vector) with a unit-norm embedding for each node of a co-occurrence graph.

    In each iteration, a node sums the vectors of all members of all its sets, each divided by the
    square root of the member's frequency. The expected sum for an average node with as many
    co-occurrences is then subtracted, so that best sellers do not dominate the embeddings.
    """
    neighbourhoods = Neighbourhoods.of(graph)
    vectors = graph.nodes.frame.withColumn("vector", hashed_vector("item", dim, seed))
    for _ in range(iterations):
        # Append a 1 so that the last element of the sum is the co-occurrence count.
        message_expr = (
            "array_append(transform(vector, x -> x / sqrt(freq)), 1D) AS vector"
        )
        messages = materialize(vectors.selectExpr("id", message_expr, "freq"))
        flows = neighbourhoods.flows(
            messages.select("id", "vector"), dim + 1
        ).unionByName(messages.frame)
        sums = flows.groupBy("id").agg(
            weighted_sum("vector", dim + 1, "freq").alias("total")
        )
        sums = materialize(sums, overall=weighted_sum("total", dim + 1))
        global_sum = lit(sums.totals["overall"]).cast("array<double>")
        share = col("total")[dim] / (global_sum[dim] + 1)
        residual = F.slice(
            zip_with("total", global_sum, lambda x, total: x - total * share), 1, dim
        )
        vectors = sums.frame.withColumn("surplus", residual).join(
            graph.nodes.lookup, "id"
        )
        vectors = vectors.withColumn("vector", l2_normalize("surplus"))
    return vectors.select("id", "vector")
