"""Customer segmentation and recommendations based on each segment's most popular products."""

from collections.abc import Iterator
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from basketweave.functions.arrays import to_dense
from basketweave.functions.scores import descending_score_key
from basketweave.kernels.cosine import ModelMatrix, cosine_similarities
from basketweave.kernels.lists import PICK_FIELDS, Assortment, select_recommendations
from basketweave.learning.clusters import k_means
from basketweave.operators.catalog import SHELF
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.lists import diversify
from basketweave.operators.model import Model
from basketweave.operators.ordering import top_k
from basketweave.operators.purchases import explode_listings
from basketweave.operators.recommender import Recommender
from basketweave.operators.similarity import CustomerBatches, map_customer_batches
from basketweave.runtime.staging import Measured, materialize, broadcast_value
from basketweave.settings import ListLimits


def segment_customers(
    vectors: Measured, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Cluster `Spending.unit_vectors` with k-means and return (customer_id, segment, distance)."""
    vector = to_dense("indices", "values", vectors.totals["size"])
    points = vectors.frame.select("customer_id", vector).toDF("id", "vector")
    clusters = k_means(points, vectors.rows, num_segments, seed)
    return clusters.selectExpr("id AS customer_id", "cluster AS segment", "distance")


def recommend_within_segments(
    recommender: Recommender,
    segments: DataFrame,
    max_candidates: int = 500,
    limits: ListLimits = ListLimits(),
) -> DataFrame:
    """Return recommendations as (customer_id, rank, segment, product, similarity, segment_buyers).

    Candidates are the `max_candidates` products with the most buyers in the segment, and similarity
    ties go to the product with more buyers. A customer with no recommendations gets one row with
    rank 0.
    """
    model = recommender.model
    customers = materialize(segments.select("customer_id", "segment"))
    packed = recommender.history.packed.join(customers.lookup, "customer_id")
    buyer_counts = explode_listings(packed).groupBy("segment", "listing").count()
    products = model.catalog.describe(buyer_counts, "product", "shelf", *SHELF)
    ranked = top_k(products, ["segment"], [desc("count"), "product"], max_candidates)
    top_products = materialize(
        ranked.withColumnsRenamed({"rank": "place", "count": "segment_buyers"})
    )

    if model.matrix is not None and model.catalog.is_small and top_products.is_small:
        recommendations = _recommend_map_side(model, packed, top_products, limits)
    else:
        recommendations = _recommend_by_join(
            recommender, customers.frame, top_products, limits
        )
    return (
        customers.frame.join(recommendations.drop("segment"), "customer_id", "left")
        .fillna(0, ["rank"])
        .select(
            "customer_id", "rank", "segment", "product", "similarity", "segment_buyers"
        )
    )


def _recommend_by_join(
    recommender: Recommender,
    customers: DataFrame,
    top_products: Measured,
    limits: ListLimits,
) -> DataFrame:
    candidates = (
        skew_safe_join(customers, top_products, ["segment"])
        .join(recommender.history.rows, ["customer_id", "listing"], "left_anti")
        .join(recommender.similarities(), ["customer_id", "shelf"])
    )
    order = [descending_score_key("similarity"), col("place")]
    return diversify(candidates, ["customer_id"], order, limits)


def _recommend_map_side(
    model: Model, packed: DataFrame, top_products: Measured, limits: ListLimits
) -> DataFrame:
    """Recommend from one broadcast assortment per segment, breaking ties by popularity rank."""
    entries = (
        top_products.select("segment", "shelf", "place", "listing").fetch().to_pandas()
    )
    assortments = {
        segment: Assortment(pa.array(group["listing"]), group["place"].to_numpy() - 1)
        for segment, group in entries.sort_values(["shelf", "place"]).groupby("segment")
    }
    get_assortments = broadcast_value(packed.sparkSession, assortments)
    key_columns = ["customer_id", "segment"]
    link_weights = astuple(model.weights)

    def recommend_batches(
        matrix: ModelMatrix, batches: CustomerBatches
    ) -> Iterator[pa.RecordBatch]:
        by_segment = get_assortments()
        shelf_vectors = matrix.shelf_vectors(link_weights)
        for customers, vectors in batches:
            for segment, assortment in by_segment.items():
                in_segment = customers["segment"].to_numpy() == segment
                members = customers.filter(in_segment)
                scores = cosine_similarities(vectors[in_segment], shelf_vectors)
                keys = members.select(key_columns)
                purchased = [members["listings"]]
                yield select_recommendations(
                    keys, scores, purchased, matrix.layout, assortment, limits
                )

    schema = f"{packed.select(key_columns).schema.toDDL()}, {PICK_FIELDS}"
    recommendations = map_customer_batches(
        packed, model.matrix, recommend_batches, schema
    )
    return recommendations.join(top_products.lookup, ["segment", "listing"])
