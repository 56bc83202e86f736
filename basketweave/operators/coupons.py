"""Quota-constrained coupon allocation that assigns the highest-scoring matches first.

A greedy scan over all candidates would have to run in a single task. Because customers and
subclasses rank each other by the same ordering, that scan yields the unique stable matching.
Deferred acceptance (Gale and Shapley, 1962) finds the same matching in rounds that each process
all customers in parallel.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from basketweave.functions.scores import descending_score_key
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k, with_row_index
from basketweave.runtime.staging import Measured, materialize, written

_IS_REFUSED = "(priority > last) IS TRUE"


def _add_priority(candidates: DataFrame) -> DataFrame:
    priority = struct(descending_score_key("similarity").alias("merit"), "customer_id")
    return candidates.withColumn("priority", priority)


def _find_priority_cutoffs(proposals: Measured, quota: int) -> DataFrame:
    """Return (subclass, last, claims) for subclasses at or over quota; `last` is the cutoff."""
    priorities = proposals.select("subclass", "priority")
    ranked = with_row_index(priorities, ["subclass", "priority"], "place")
    if priorities.is_small:
        # The rows are already sorted in one partition, so a window avoids a second scan and sort.
        subclass_window = Window.partitionBy("subclass")
        agg_exprs = {
            "start": F.min("place").over(subclass_window),
            "claims": count("*").over(subclass_window),
        }
        cutoffs = ranked.withColumns(agg_exprs).where(f"place = start + {quota - 1}")
    else:
        agg_exprs = expr("min(place) start"), expr("count(*) claims")
        full_subclasses = (
            ranked.groupBy("subclass").agg(*agg_exprs).where(f"claims >= {quota}")
        )
        cutoff_positions = full_subclasses.selectExpr(
            f"start + {quota - 1} AS place", "claims"
        )
        cutoffs = ranked.join(proposals.lookup_of(cutoff_positions), "place")
    return cutoffs.selectExpr("subclass", "priority AS last", "claims")


def _next_claims(candidates: DataFrame, cutoffs: Measured) -> DataFrame:
    """Return each customer's top-ranked candidate that is not rejected by `cutoffs`."""
    with_cutoffs = skew_safe_join(
        _add_priority(candidates), cutoffs, ["subclass"], "left"
    )
    eligible = with_cutoffs.where(~expr(_IS_REFUSED)).drop("last", "claims")
    return top_k(eligible, ["customer_id"], ["rank"], 1)


def allocate(
    candidates: DataFrame,
    quota: int,
    get_all_candidates: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Select at most one of the `candidates` per customer and at most `quota` per subclass.

    Candidates have customer_id, subclass, similarity and a per-customer `rank`, and are unique on
    (customer_id, subclass). They are prioritized by similarity, with ties broken by customer_id.

    Every round scans the candidates, but most customers need only their top few. Truncated lists
    give the same result if `get_all_candidates` returns the full lists for a DataFrame of
    customers who have exhausted theirs.
    """
    staged_candidates = written(candidates)
    proposals = materialize(_add_priority(staged_candidates.where("rank = 1")), written)
    while True:
        cutoffs = materialize(
            _find_priority_cutoffs(proposals, quota),
            short=count_if(col("claims") > quota),
        )
        if not cutoffs.totals["short"]:
            return proposals.frame.select(candidates.columns)
        with_cutoffs = skew_safe_join(
            proposals.frame, cutoffs, ["subclass"], "left", is_stored=True
        )
        accepted = with_cutoffs.where(~expr(_IS_REFUSED)).select(
            proposals.frame.columns
        )
        rejected = proposals.select("customer_id").bounding(
            with_cutoffs.where(_IS_REFUSED)[["customer_id"]]
        )
        new_proposals = _next_claims(
            staged_candidates.join(rejected.lookup, "customer_id"), cutoffs
        )
        updated_proposals = materialize(accepted.unionByName(new_proposals), written)
        if get_all_candidates is not None and updated_proposals.rows < proposals.rows:
            unmatched = materialize(
                rejected.frame.join(updated_proposals.frame, "customer_id", "left_anti")
            )
            fallback_proposals = _next_claims(
                get_all_candidates(unmatched.lookup), cutoffs
            )
            updated_proposals = materialize(
                updated_proposals.frame.unionByName(fallback_proposals), written
            )
        proposals = updated_proposals
