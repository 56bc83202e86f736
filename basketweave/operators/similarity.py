"""Cosine similarity between customers and shelves.

All products on a shelf share a vector, so the cost scales with the number of shelves rather than
the number of products. A model within the broadcast limit is broadcast as a matrix; a larger one
is joined to the customer vectors. Both strategies produce the same results.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt

from basketweave.kernels.batches import split_batches
from basketweave.kernels.cosine import ModelMatrix, cosine_similarities
from basketweave.operators.affinity import link_weight
from basketweave.operators.history import History
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.model import Model
from basketweave.runtime.staging import checkpointed, materialize, broadcast_value

CustomerBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]


def map_customer_batches(
    packed: DataFrame,
    matrix: ModelMatrix,
    batch_fn: Callable[[ModelMatrix, CustomerBatches], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `batch_fn` per partition to batches of packed customer rows and their unit vectors.

    Longer purchase histories give fewer customers per batch. Zero-vector customers are dropped.
    """
    get_matrix = broadcast_value(packed.sparkSession, matrix)

    def vectorize_batches(
        matrix: ModelMatrix, batches: Iterator[pa.RecordBatch]
    ) -> CustomerBatches:
        for customers in split_batches(batches, len(matrix.links)):
            vectors = matrix.customer_vectors(
                customers["listings"], customers["amounts"]
            )
            if (is_nonzero := vectors.any(axis=1)).any():
                yield customers.filter(is_nonzero), vectors[is_nonzero]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = get_matrix()
        return batch_fn(matrix, vectorize_batches(matrix, batches))

    return packed.mapInArrow(process_partition, schema)


def compute_shelf_similarities(history: History, model: Model) -> DataFrame:
    """Return (customer_id, shelf, similarity) for each shelf and customer with a non-zero vector.

    The similarity is 0 if the vectors do not overlap, and null if the shelf vector is all zero.
    """
    return (
        _score_by_join(history, model)
        if model.matrix is None
        else _score_by_matrix(history, model)
    )


def compute_customer_weights(history: History, model: Model) -> DataFrame:
    """Return the non-zero customer vector entries as (customer_id, source, weight, length)."""
    customer_window = Window.partitionBy("customer_id")
    amounts = (
        model.catalog.describe(history.by_customer().rows, "subclass")
        .groupBy("customer_id", "subclass")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        skew_safe_join(amounts, model.mean_shares, ["subclass"])
        .where("amount > 0 AND mean_share > 0")
        .withColumn(
            "weight",
            expr("amount / mean_share") / F.sum("amount").over(customer_window),
        )
        .withColumn(
            "length", sqrt(F.sum(expr("weight * weight")).over(customer_window))
        )
        .selectExpr("customer_id", "subclass AS source", "weight", "length")
    )


def _score_by_join(history: History, model: Model) -> DataFrame:
    keys = ["customer_id", "shelf"]
    vectors = checkpointed(compute_customer_weights(history, model))
    affinity = link_weight(model.weights)
    shelf_norms = model.links.frame.groupBy("shelf").agg(
        sqrt(F.sum(affinity * affinity)).alias("shelf_length")
    )
    dot_products = (
        skew_safe_join(vectors, model.links, ["source"])
        .groupBy(keys)
        .agg(F.sum(expr("weight / length") * affinity).alias("overlap"))
    )
    customer_shelf_pairs = model.catalog.with_every_shelf(
        vectors.select("customer_id").distinct()
    )
    similarity = "try_divide(least(coalesce(overlap, 0D), shelf_length), shelf_length)"
    return (
        skew_safe_join(
            customer_shelf_pairs, materialize(shelf_norms), ["shelf"], "left"
        )
        .join(dot_products, keys, "left")
        .selectExpr(*keys, f"{similarity} AS similarity")
    )


def _score_by_matrix(history: History, model: Model) -> DataFrame:
    packed = history.one_row_each()
    link_weights = astuple(model.weights)

    def score_batches(
        matrix: ModelMatrix, batches: CustomerBatches
    ) -> Iterator[pa.RecordBatch]:
        shelf_vectors = matrix.shelf_vectors(link_weights)
        for customers, vectors in batches:
            scores = cosine_similarities(vectors, shelf_vectors)
            customer_idx, shelf_idx = np.indices(scores.shape).reshape(2, -1)
            similarity = pa.array(scores.ravel(), from_pandas=True)
            ids = customers["customer_id"].take(customer_idx)
            yield pa.record_batch(
                {"customer_id": ids, "shelf": shelf_idx, "similarity": similarity}
            )

    id_ddl = packed.select("customer_id").schema.toDDL()
    return map_customer_batches(
        packed,
        model.matrix,
        score_batches,
        f"{id_ddl}, shelf bigint, similarity double",
    )
