"""Refresh each customer's recommendations as new purchases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, expr

from basketweave.operators.history import History
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.model import Model
from basketweave.operators.purchases import explode_listings
from basketweave.operators.recommender import Recommender
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import materialize
from basketweave.settings import ListLimits
from basketweave.sources.stored import Buckets, CountTable, KeyedTable
from basketweave.streaming.job import ReceiptJob

BOUGHT_KEYS = ["customer_id", "product"]
BOUGHT_SCHEMA = "customer_id bigint, product string, baskets bigint"
RECOMMENDATION_SCHEMA = (
    "customer_id bigint, rank int, product string, similarity double"
)


class RecommendationStream(ReceiptJob):
    """Maintains (customer_id, rank, product, similarity) using a pretrained model.

    Only customers in the current batch are rescored, and only their buckets of the purchase history
    are read. Restarts on the same `folder` must use the same model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        limits: ListLimits = ListLimits(),
        buckets: Buckets = Buckets("customer_id"),
    ) -> None:
        super().__init__(spark, folder, model.catalog)
        self.model = model
        self.limits = limits
        self.bought = CountTable(
            spark, f"{folder}/bought", BOUGHT_SCHEMA, BOUGHT_KEYS, None, buckets
        )
        self.lists = KeyedTable(
            spark, f"{folder}/lists", RECOMMENDATION_SCHEMA, ["customer_id"], buckets
        )

    def add_baskets(self, contents: DataFrame, label: str) -> None:
        contents = contents.where("customer_id IS NOT NULL")
        counts = explode_listings(contents).groupBy("customer_id", "listing")
        counts = self.catalog.describe(
            counts.agg(count("*").alias("baskets")), "product"
        )
        if self.catalog.has_shared_products:
            counts = counts.dropDuplicates(BOUGHT_KEYS)
        bucket_ids = collect_set(self.bought.buckets.number)
        _, customers = run_concurrently(
            self.spark,
            lambda: self.bought.upsert(label, counts),
            lambda: materialize(
                contents.select("customer_id").distinct(), buckets=bucket_ids
            ),
        )
        stored_counts = self.bought.read(
            customers.lookup, buckets=customers.totals["buckets"]
        )
        purchases = skew_safe_join(stored_counts, self.catalog.listings, ["product"])
        history_rows = purchases.withColumn("amount", expr("double(baskets * lines)"))
        recommender = Recommender(
            self.model, History.from_rows(history_rows, self.catalog)
        )
        self.lists.replace(
            label, recommender.recommend(self.limits), clear=customers.frame
        )

    def result(self) -> DataFrame:
        return self.lists.read()
