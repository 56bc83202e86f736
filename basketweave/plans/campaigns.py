"""Campaign jobs: coupon allocation and offer uplift measurement."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from basketweave.functions.scores import quantize_score
from basketweave.operators.catalog import SHELF
from basketweave.operators.coupons import allocate
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.recommender import Recommender
from basketweave.operators.uplift import count_purchases_around_offers
from basketweave.plans.shop import HAS_CUSTOMER_ID_AND_TIMESTAMP, RetailDataset
from basketweave.settings import ListLimits, ModelSettings

# Subclasses of a class score similarly, so their quotas are exhausted together. Prefetch enough
# candidates per customer to get past this many classes; fetch more only for those who need them.
PREFETCH_CLASSES = 2


def allocate_coupons(
    spark: SparkSession,
    data_dir: str,
    coupons_per_customer: float = 2.0,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Allocate each customer at most one coupon for an unpurchased product, best matches first.

    The budget of `coupons_per_customer` is divided evenly among the subclasses. Returns
    (customer_id, product, class, subclass, similarity), for similarities above 0.
    """
    dataset = RetailDataset(spark, data_dir)
    recommender = dataset.recommender(settings=settings)
    shelves = dataset.catalog.shelves.compact
    num_subclasses = max(1, shelves.select("subclass").distinct().count())
    quota = math.ceil(
        coupons_per_customer * recommender.history.customers.count() / num_subclasses
    )
    max_class_size = (
        shelves.groupBy("class").count().agg(F.max("count")).first()[0] or 0
    )
    prefetch_size = min(num_subclasses, PREFETCH_CLASSES * max_class_size + 1)

    def get_candidates(ranker: Recommender, length: int) -> DataFrame:
        recommendations = ranker.recommend(
            ListLimits(length=length, per_class=num_subclasses)
        )
        return recommendations.where(
            (quantize_score("similarity") > 0) & lit(quota > 0)
        )

    def get_all_candidates(customers: DataFrame) -> DataFrame:
        return get_candidates(recommender.for_customers(customers), num_subclasses)

    initial_candidates = get_candidates(recommender, prefetch_size)
    allocations = allocate(
        initial_candidates,
        quota,
        get_all_candidates if prefetch_size < num_subclasses else None,
    )
    return allocations.select("customer_id", "product", *SHELF, "similarity")


def offer_uplift(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Measure the change in purchases of an offered product against customers never offered it.

    Returns (channel, discount_pct, offers, purchases_before, purchases_after, control_before,
    control_after, uplift) for the `days` before and after each first offer. An uplift above 1
    means that purchases rose more in the treatment group than in the control group.
    """
    dataset = RetailDataset(spark, data_dir)
    offers = skew_safe_join(
        dataset.table("offers"), dataset.catalog.numbers, ["product"], is_stored=True
    )
    contents = dataset.contents(HAS_CUSTOMER_ID_AND_TIMESTAMP, ["bought_at"])
    totals = count_purchases_around_offers(
        offers, contents, ["channel", "discount_pct"], days
    )
    uplift = (
        "try_divide(purchases_after * control_before, purchases_before * control_after)"
    )
    return totals.withColumn("uplift", expr(uplift))
