"""Audience selection: the top-ranked customers for each product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, zeroifnull

from basketweave.functions.scores import descending_score_key
from basketweave.operators.ordering import top_k
from basketweave.operators.recommender import Recommender
from basketweave.runtime.staging import materialize


def find_audiences(
    recommender: Recommender, size: int = 20, pool: int = 500
) -> DataFrame:
    """Return (product, rank, customer_id, similarity) for each product's most similar non-buyers.

    Products on a shelf share a customer ranking, so the top `pool` customers are selected per
    shelf. Each product reads the first `size` of them, plus one for each of its buyers in the pool.
    A product that exhausts the pool falls back to a join against all customers, so the result is
    exact for any pool size.
    """
    catalog = recommender.model.catalog
    history = recommender.history
    sort_keys = [descending_score_key("similarity"), "customer_id"]
    scores = recommender.similarities().where("similarity > 0")
    top_customers = materialize(
        top_k(scores, ["shelf"], sort_keys, pool).withColumnRenamed("rank", "place")
    )
    pool_history = history.only(top_customers.select("customer_id").lookup)
    buyers = materialize(
        catalog.describe(pool_history.rows, "shelf")
        .join(top_customers.lookup, ["customer_id", "shelf"])
        .select("listing", "place")
    )

    pool_sizes = top_customers.compact.groupBy("shelf").agg(count("*").alias("pooled"))
    buyer_counts = buyers.compact.groupBy("listing").agg(count("*").alias("buyers"))
    scan_depths = materialize(
        catalog.describe(catalog.listings.frame.select("listing"), "shelf")
        .join(top_customers.lookup_of(pool_sizes), "shelf")
        .join(buyers.lookup_of(buyer_counts), "listing", "left")
        .withColumn("reach", zeroifnull("buyers") + size)
        .withColumn("runs_out", expr(f"reach > pooled AND pooled = {pool}")),
        running_out=count_if("runs_out"),
    )

    columns = ["listing", "customer_id", "similarity"]
    candidates = (
        scan_depths.frame.where("NOT runs_out")
        .selectExpr("listing", "shelf", "explode(sequence(1, int(reach))) AS place")
        .join(buyers.lookup, ["listing", "place"], "left_anti")
        .join(top_customers.lookup, ["shelf", "place"])
        .select(columns)
    )
    if scan_depths.totals["running_out"]:
        fallback_listings = scan_depths.lookup_of(
            scan_depths.frame.where("runs_out").select("listing", "shelf")
        )
        fallback_buyers = history.rows.join(fallback_listings, "listing", "left_semi")
        fallback_candidates = scores.join(fallback_listings, "shelf").join(
            fallback_buyers, columns[:2], "left_anti"
        )
        candidates = candidates.union(fallback_candidates.select(columns))

    audiences = catalog.describe(
        top_k(candidates, ["listing"], sort_keys, size), "product"
    )
    return audiences.select("product", "rank", "customer_id", "similarity")
