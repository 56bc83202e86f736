"""Approximate jobs that trade a small, documented error for much lower compute cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from basketweave.functions.dates import utc_month
from basketweave.learning.neighbours import nearest_customers
from basketweave.operators.catalog import SHELF
from basketweave.operators.pair_graph import GraphThresholds, with_node_attributes
from basketweave.operators.rules import (
    meets_rule_thresholds,
    compute_pair_statistics,
    with_rule_measures,
)
from basketweave.plans.shop import HAS_CUSTOMER_ID_AND_TIMESTAMP, RetailDataset
from basketweave.runtime.staging import written
from basketweave.settings import Thresholds

# 2 ** 14 registers: a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def approx_category_reach(
    spark: SparkSession, data_dir: str, sketch_path: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per subclass, by month and overall.

    A HyperLogLog sketch per subclass and month is written to a new table at `sketch_path`. The
    sketches are merged for the overall rows, and can be merged for any other range of months.
    Returns (subclass, period, purchases, customers), with a period of 'YYYY-MM' or 'all'.
    """
    sketches = (
        RetailDataset(spark, data_dir)
        .purchases(HAS_CUSTOMER_ID_AND_TIMESTAMP, ["bought_at"])
        .groupBy("subclass", utc_month("bought_at").alias("month"))
        .agg(
            count("*").alias("purchases"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )
    periods = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    # Union the sketch with itself so the estimate depends only on its registers, not on row order.
    distinct_customers = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return (
        written(sketches, sketch_path)
        .withColumn("period", periods)
        .groupBy("subclass", "period")
        .agg(
            F.sum("purchases").alias("purchases"),
            hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "subclass", "period", "purchases", distinct_customers.alias("customers")
        )
    )


def approx_frequent_product_pairs(
    spark: SparkSession,
    data_dir: str,
    support: float = 0.001,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Find product pairs that meet the minimum `support`, without shuffling infrequent pairs.

    Counts are never overestimated, and are underestimated by at most `tolerance` of the baskets;
    pairs within that margin below `support` may be included. Returns (product_a, product_b, freq).
    """
    thresholds = GraphThresholds(min_support=support, tolerance=tolerance)
    graph = RetailDataset(spark, data_dir).product_graph(thresholds)
    return with_node_attributes(graph.edges, graph.nodes).selectExpr(
        "least(lhs_item, rhs_item) AS product_a",
        "greatest(lhs_item, rhs_item) AS product_b",
        "freq",
    )


def sampled_subclass_rules(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 42,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Preview the subclass association rules on a sample of whole baskets.

    Baskets are sampled at read time by a hash of their id, so the sample is consistent across
    duplicates and reruns. Returns (lhs, rhs, sample_baskets, lhs_baskets, support, confidence).
    """
    normalized_hash = xxhash64("basket_id", lit(seed)) / 2.0**64 + 0.5
    counts = RetailDataset(spark, data_dir).pair_counts(
        "subclass", normalized_hash <= fraction
    )
    rules = with_rule_measures(
        compute_pair_statistics(counts).where(meets_rule_thresholds(thresholds))
    )
    return rules.selectExpr(
        "lhs",
        "rhs",
        "total AS sample_baskets",
        "lhs_freq AS lhs_baskets",
        "support",
        "confidence",
    )


def approx_similarity_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of customer similarity per shelf, for setting campaign thresholds.

    Returns (class, subclass, percentile, customers, similarity).
    """
    dataset = RetailDataset(spark, data_dir)
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        dataset.recommender()
        .similarities()
        .where("similarity IS NOT NULL")
        .groupBy("shelf")
        .agg(
            count("*").alias("customers"),
            percentile_approx("similarity", probabilities, QUANTILE_ACCURACY).alias(
                "similarity"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select("shelf", "customers", inline(arrays_zip("percentile", "similarity")))
    )
    enriched = dataset.catalog.describe_shelves(quantiles, *SHELF)
    return enriched.select(*SHELF, "percentile", "customers", "similarity")


def approx_similar_customers(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each customer's approximate nearest neighbours without comparing all pairs.

    Returns (customer_id, rank, neighbour_id, similarity). The cosine similarities are exact, but a
    closer neighbour can be missed.
    """
    return nearest_customers(
        RetailDataset(spark, data_dir).spending().unit_vectors(), neighbours
    )
