"""Explanations of why a product was recommended to a customer."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from basketweave.functions.scores import descending_score_key
from basketweave.operators.affinity import link_name, link_weight
from basketweave.operators.catalog import SHELF
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.recommender import Recommender
from basketweave.operators.similarity import compute_customer_weights
from basketweave.runtime.partitions import repartition_by_keys
from basketweave.runtime.staging import materialize

# Each task sorts and groups its customers' full purchase history several times.
LIST_ROWS_PER_TASK = 100_000


def explain_lists(recommender: Recommender, recommendations: DataFrame) -> DataFrame:
    """Add source, reason, contribution and novelty to the output of `Recommender.recommend`.

    A similarity is a sum with one term per subclass that the customer buys from. `source` is the
    subclass with the largest term, `reason` its link to the product, and `contribution` its share
    of the sum. All three are null for a product with no positive term.
    """
    model = recommender.model
    keys = ["customer_id", "rank"]
    materialized = materialize(recommendations)
    history = replace(
        recommender.history, tasks=math.ceil(materialized.rows / LIST_ROWS_PER_TASK)
    )
    recommendations = repartition_by_keys(
        materialized.frame, ["customer_id"], history.tasks
    )
    with_shelf = skew_safe_join(recommendations, model.catalog.shelves, SHELF).select(
        *keys, "shelf"
    )
    weighted = with_shelf.join(compute_customer_weights(history, model), "customer_id")
    top_term = F.min(struct(descending_score_key("term"), "source", "link", "term"))
    explanations = (
        skew_safe_join(weighted, model.links, ["shelf", "source"])
        .withColumn("term", col("weight") * link_weight(model.weights))
        .where("term > 0")
        .groupBy(keys)
        .agg(top_term.alias("top"), F.sum("term").alias("total"))
        .selectExpr(*keys, "top.source", "top.link", "top.term / total AS contribution")
        .withColumn("reason", link_name())
        .drop("link")
    )
    return history.with_novelty(recommendations).join(explanations, keys, "left")
