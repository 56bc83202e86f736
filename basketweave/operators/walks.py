"""Random walks with restart over the subclass co-purchase graph."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, posexplode

from basketweave.functions.scores import descending_score_key
from basketweave.kernels.ranking import top_unpurchased_subclasses
from basketweave.operators.cooccurrence import symmetrize_pairs
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k
from basketweave.operators.vectors import Spending
from basketweave.runtime.staging import (
    Measured,
    get_broadcast_limit,
    checkpointed,
    materialize,
    broadcast_value,
)


@dataclass(frozen=True)
class RandomWalkSettings:
    """Number of steps, restart probability per step, and recommendations per customer."""

    steps: int = 10
    restart: float = 0.5
    suggestions: int = 5


def compute_transition_probabilities(pair_counts: DataFrame) -> Measured:
    """Normalize pair counts to (subclass, target, move); move is the transition probability."""
    edges = symmetrize_pairs(pair_counts.where("rhs IS NOT NULL"))
    probability = col("freq") / F.sum("freq").over(Window.partitionBy("lhs"))
    return materialize(
        edges.select("lhs", "rhs", probability).toDF("subclass", "target", "move")
    )


def recommend_subclasses(
    spending: Spending,
    transitions: Measured,
    settings: RandomWalkSettings = RandomWalkSettings(),
) -> DataFrame:
    """Return (customer_id, rank, subclass, score) from walks seeded with each customer's shares.

    Only subclasses that the customer has never purchased are recommended.
    """
    if transitions.rows and transitions.is_small:
        table = transitions.fetch()
        if 8 * len(table["subclass"].unique()) ** 2 <= get_broadcast_limit(
            transitions.frame.sparkSession
        ):
            return _walk_by_matrix(spending, table, settings)
    return _walk_by_join(spending, transitions, settings)


def _walk_by_matrix(
    spending: Spending, transitions: pa.Table, settings: RandomWalkSettings
) -> DataFrame:
    """Precompute all steps as one matrix (the walk is linear) and apply it once per customer."""
    names = transitions["subclass"].unique().sort()
    transition_matrix = np.zeros((len(names), len(names)))
    transition_matrix[
        pc.index_in(transitions["subclass"], names),
        pc.index_in(transitions["target"], names),
    ] = transitions["move"]
    walk_matrix = identity = np.eye(len(names))
    for _ in range(settings.steps):
        walk_matrix = (
            settings.restart * identity
            + (1 - settings.restart) * walk_matrix @ transition_matrix
        )
    get_walk_model = broadcast_value(spending.packed.sparkSession, (names, walk_matrix))

    @arrow_udf("array<struct<subclass: string, score: double>>")
    def recommend(subclasses: pa.Array, amounts: pa.Array) -> pa.Array:
        return top_unpurchased_subclasses(
            subclasses, amounts, *get_walk_model(), settings.suggestions
        )

    recommendations = posexplode(recommend("entries.subclass", "entries.amount")).alias(
        "place", "reached"
    )
    ranked = spending.packed.select("customer_id", recommendations)
    return ranked.selectExpr("customer_id", "place + 1 AS rank", "reached.*")


def _walk_by_join(
    spending: Spending, transitions: Measured, settings: RandomWalkSettings
) -> DataFrame:
    keys = ["customer_id", "subclass"]
    scores = initial_scores = spending.shares.selectExpr(*keys, "share AS score")
    restart_scores = initial_scores.withColumn("score", col("score") * settings.restart)
    for _ in range(settings.steps):
        propagated = skew_safe_join(scores, transitions, ["subclass"]).select(
            "customer_id", "target", expr("score * move") * (1 - settings.restart)
        )
        next_scores = (
            restart_scores.union(propagated)
            .groupBy(keys)
            .agg(F.sum("score").alias("score"))
        )
        scores = checkpointed(next_scores)
    candidates = scores.where("score > 0").join(initial_scores, keys, "left_anti")
    ranked = top_k(
        candidates,
        ["customer_id"],
        [descending_score_key("score"), "subclass"],
        settings.suggestions,
    )
    return ranked.select("customer_id", "rank", "subclass", "score")
