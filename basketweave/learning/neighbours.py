"""Approximate nearest-neighbour search that scales linearly with the number of customers.

Relative spending vectors are dominated by a few unusual subclasses, and similar customers share
some of them. Each customer is bucketed by their highest-weighted subclasses (anchors), each bucket
is sorted by its members' other anchors, and cosine similarity is computed only within blocks of
that ordering. Blocks have a fixed size, so a popular subclass yields more blocks, not larger ones.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from basketweave.functions.scores import descending_score_key
from basketweave.kernels.ranking import nearest_in_block
from basketweave.operators.ordering import top_k, with_row_index
from basketweave.runtime.staging import Measured, checkpointed, materialize


def nearest_customers(
    vectors: Measured, k: int = 5, num_anchors: int = 6, block_size: int = 512
) -> DataFrame:
    """Return (customer_id, rank, neighbour_id, similarity) from the output of `unit_vectors`.

    Similarities are exact, but true neighbours can be missed. Increasing `num_anchors` or
    `block_size` improves recall at a proportional cost.
    """
    entries = vectors.frame.selectExpr(
        "customer_id", "inline(arrays_zip(indices, values)) AS (anchor, weight)"
    )
    # Always assign a subclass's top two buyers to its bucket, so no bucket has a single member.
    top_buyers = materialize(
        top_k(entries, ["anchor"], [descending_score_key("weight"), "customer_id"], 2)
    )
    shared_anchors = top_buyers.lookup_of(
        top_buyers.frame.where("rank = 2").select("anchor")
    )
    top_anchors = top_k(
        entries.join(shared_anchors, "anchor"),
        ["customer_id"],
        [descending_score_key("weight"), "anchor"],
        num_anchors,
    )
    bucketed = (
        top_anchors.unionByName(
            top_buyers.frame.withColumn("rank", lit(num_anchors + 1))
        )
        .groupBy("customer_id")
        .agg(
            expr(
                "array_distinct(sort_array(collect_list((rank, anchor))).anchor) AS anchors"
            )
        )
        .selectExpr("customer_id", "explode(anchors) AS anchor", "anchors")
        .withColumn("anchors", expr("array_remove(anchors, anchor)"))
    )
    indexed = with_row_index(
        checkpointed(bucketed), ["anchor", "anchors", "customer_id"], "place"
    )

    def search_block(block: pa.Table) -> pa.Table:
        return nearest_in_block(block, k)

    candidates = (
        indexed.selectExpr("customer_id", f"place DIV {block_size} AS block")
        .join(vectors.lookup, "customer_id")
        .groupBy("block")
        .applyInArrow(
            search_block, "customer_id bigint, neighbour_id bigint, similarity double"
        )
        .repartition("customer_id")
        .groupBy("customer_id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    nearest = top_k(
        candidates,
        ["customer_id"],
        [descending_score_key("similarity"), "neighbour_id"],
        k,
    )
    return nearest.select("customer_id", "rank", "neighbour_id", "similarity")
