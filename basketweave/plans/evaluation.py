"""Recommendation evaluation: holdout metrics, catalog coverage and offer acceptance."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from basketweave.functions.dates import is_before
from basketweave.functions.scores import SCORE_SCALE, quantize_score
from basketweave.operators.catalog import SHELF
from basketweave.operators.evaluation import Holdout
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import with_row_index
from basketweave.operators.purchases import explode_listings
from basketweave.operators.recommender import Recommender
from basketweave.plans.shop import RECENT_FROM, RetailDataset
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import materialize
from basketweave.settings import AffinityWeights, ListLimits, ModelSettings


def _split_holdout(
    dataset: RetailDataset, test_from: date, settings: ModelSettings
) -> Holdout:
    contents = dataset.stored_contents("bought_at IS NOT NULL", ["bought_at"])
    return Holdout.split(contents, dataset.catalog, test_from, settings)


def holdout_evaluation(
    spark: SparkSession,
    data_dir: str,
    test_from: date = RECENT_FROM,
    cutoffs: Sequence[int] = (1, 5, 10),
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Evaluate the recommender and a popularity baseline on first purchases from `test_from` on.

    Returns (method, k, customers, hits, precision, recall, hit_rate, ndcg) for the methods
    'similarity' and 'popular', both trained on the earlier baskets.
    """
    holdout = _split_holdout(RetailDataset(spark, data_dir), test_from, settings)
    max_k = max(cutoffs)
    similarity_recs, popular_recs = run_concurrently(
        spark,
        lambda: holdout.evaluated.recommend(ListLimits(length=max_k)),
        lambda: holdout.best_seller_lists(max_k),
    )
    return holdout.score(
        {"similarity": similarity_recs, "popular": popular_recs}, cutoffs
    )


def tune_affinity_weights(
    spark: SparkSession,
    data_dir: str,
    test_from: date = RECENT_FROM,
    same_class_pct: Sequence[int] = (25, 50, 75),
    subclass_rule_pct: Sequence[int] = (50, 100),
    class_rule_pct: Sequence[int] = (0, 25),
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run a grid search over affinity weights on a holdout set and flag the best combination.

    The model is fitted once, and each pass over the customers scores as many combinations as fit in
    a task. Returns the three percentages with hits, subclass_hits and best. Trials are ranked by
    subclass_hits first, as the weights cannot distinguish products within a subclass.
    """
    holdout = _split_holdout(RetailDataset(spark, data_dir), test_from, settings)
    param_names = ["same_class_pct", "subclass_rule_pct", "class_rule_pct"]
    grid = list(product(same_class_pct, subclass_rule_pct, class_rule_pct))
    same_subclass_weight = settings.weights.same_subclass
    weightings = [
        AffinityWeights(same_subclass_weight, *(pct / 100 for pct in params))
        for params in grid
    ]

    # Each collected list is bounded by the number of products in the subclass.
    targets = holdout.targets.groupBy("customer_id", "subclass").agg(
        collect_list("product").alias("targets")
    )
    scores = (
        holdout.evaluated.recommend_each(weightings)
        .join(materialize(targets).lookup, ["customer_id", "subclass"])
        .selectExpr("weighting", "array_contains(targets, product) AS is_hit")
        .unionByName(spark.range(len(grid)).toDF("weighting"), allowMissingColumns=True)
        .groupBy("weighting")
        .agg(count_if("is_hit").alias("hits"), count("is_hit").alias("subclass_hits"))
    )
    param_cols = [
        lit(list(values))[col("weighting")].alias(name)
        for name, values in zip(param_names, zip(*grid))
    ]
    trials = materialize(scores.select(*param_cols, "hits", "subclass_hits"))
    ranked = with_row_index(
        trials, [desc("subclass_hits"), desc("hits"), *param_names], "place"
    )
    return ranked.withColumn("best", expr("place = 0")).drop("place")


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shelf's product coverage and its share of recommendations and purchases.

    Returns (class, subclass, products, products_recommended, recommendations, mean_rank,
    exposure_share, purchase_share).
    """
    dataset = RetailDataset(spark, data_dir)
    catalog = dataset.catalog
    contents = dataset.stored_contents()
    purchase_counts = explode_listings(contents).groupBy("listing").count()
    recommendation_stats = (
        Recommender.fit_contents(contents, catalog)
        .recommend()
        .groupBy("product")
        .agg(count("*").alias("times"), F.sum("rank").alias("rank_sum"))
    )
    shelf_stats = materialize(
        catalog.listings.frame.join(
            catalog.listings.lookup_of(purchase_counts), "listing", "left"
        )
        .join(catalog.listings.lookup_of(recommendation_stats), "product", "left")
        .groupBy(SHELF)
        .agg(
            count("*").alias("products"),
            count("times").alias("products_recommended"),
            expr("zeroifnull(sum(times)) AS recommendations"),
            expr("sum(rank_sum) / sum(times) AS mean_rank"),
            expr("zeroifnull(sum(count)) AS purchases"),
        ),
        recommendations=F.sum("recommendations"),
        purchases=F.sum("purchases"),
    )

    def compute_share(col_name: str) -> Column:
        return try_divide(col_name, lit(shelf_stats.totals[col_name]).cast("bigint"))

    shares = {
        "exposure_share": compute_share("recommendations"),
        "purchase_share": compute_share("purchases"),
    }
    return shelf_stats.frame.withColumns(shares).drop("purchases")


def offer_acceptance_by_similarity(
    spark: SparkSession, data_dir: str, shown_from: date = RECENT_FROM
) -> DataFrame:
    """Compute offer acceptance rates from `shown_from` on, by similarity band and product novelty.

    Bands are 0.1 wide; band -1 holds products with a zero vector. Returns (band, novelty, offers,
    accepted, rate).
    """
    dataset = RetailDataset(spark, data_dir)
    catalog = dataset.catalog
    recommender = dataset.recommender(is_before("bought_at", shown_from))
    responses = (
        dataset.table("offers")
        .where(~is_before("shown_at", shown_from) & col("accepted").isNotNull())
        .select("offer_id", "customer_id", "product", "accepted")
        .distinct()
        .groupBy("customer_id", "product")
        .agg(count("*").alias("offers"), count_if("accepted").alias("accepted"))
    )
    matched_responses = skew_safe_join(
        responses, catalog.listings.select("product", "listing"), ["product"]
    )
    offers = materialize(
        catalog.describe(matched_responses.drop("product"), "shelf", *SHELF)
    )
    recipient_recommender = recommender.for_customers(
        offers.select("customer_id").lookup
    )
    scored_offers = recipient_recommender.similarities().join(
        offers.lookup, ["customer_id", "shelf"]
    )
    join_keys = ["customer_id", "listing"]
    prior_purchases = recipient_recommender.history.rows.join(
        offers.lookup, join_keys, "left_semi"
    )
    band_index = least(
        floor(quantize_score("similarity") / (SCORE_SCALE // 10)), lit(9)
    )
    band = when(col("similarity").isNull(), -1).otherwise(band_index).cast("int")
    novelty = expr("if(amount IS NULL, novelty, 'bought')")
    return (
        recipient_recommender.history.with_novelty(scored_offers)
        .join(prior_purchases, join_keys, "left")
        .groupBy(band.alias("band"), novelty.alias("novelty"))
        .agg(F.sum("offers").alias("offers"), F.sum("accepted").alias("accepted"))
        .withColumn("rate", expr("accepted / offers"))
    )
