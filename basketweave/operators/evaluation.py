"""Offline evaluation of recommendations against held-out first-time purchases."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, element_at, explode, expr, lit, size

from basketweave.functions.dates import is_before
from basketweave.operators.candidates import first_unbought_listings
from basketweave.operators.catalog import Catalog
from basketweave.operators.history import History
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k, with_row_index
from basketweave.operators.purchases import explode_listings
from basketweave.operators.recommender import Recommender
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import Measured, checkpointed, materialize
from basketweave.settings import ModelSettings


@dataclass(frozen=True)
class Holdout:
    """A recommender fitted on data before a split date, and first-time purchases from that date on.

    `training` holds the training basket contents and `targets` is (customer_id, product, subclass).
    `customers` is (customer_id, targets) for customers eligible for evaluation: those with a
    purchase in the training period and a first-time purchase in the test period.
    """

    training: DataFrame
    recommender: Recommender
    targets: DataFrame
    customers: Measured

    @classmethod
    def split(
        cls,
        contents: DataFrame,
        catalog: Catalog,
        test_from: date,
        settings: ModelSettings = ModelSettings(),
    ) -> "Holdout":
        """Split stored basket contents into train and test by bought_at, dropping undated ones."""
        is_training = is_before("bought_at", test_from)
        recommender, test_history = run_concurrently(
            contents.sparkSession,
            lambda: Recommender.fit_contents(
                contents.where(is_training), catalog, settings
            ),
            lambda: History.from_contents(contents.where(~is_training), catalog),
        )
        first_purchases = checkpointed(test_history.new_since(recommender.history))
        customers = materialize(
            first_purchases.groupBy("customer_id").agg(count("*").alias("targets"))
        )
        targets = catalog.describe(first_purchases, "product", "subclass").drop(
            "listing"
        )
        return cls(contents.where(is_training), recommender, targets, customers)

    @property
    def evaluated(self) -> Recommender:
        """The recommender restricted to customers eligible for evaluation."""
        return self.recommender.for_customers(self.customers.lookup)

    def best_seller_lists(self, length: int) -> DataFrame:
        """Return (customer_id, rank, product) for unpurchased training-period best sellers."""
        sales = (
            explode_listings(self.training)
            .groupBy("listing")
            .agg(count("*").alias("sales"))
        )
        product_sales = materialize(
            self.recommender.model.catalog.describe(sales, "product")
        )
        sales_ranking = materialize(
            with_row_index(product_sales, [desc("sales"), "product"], "place")
        )

        # Treat the sales ranking as a single shelf, with positions as listing IDs. A customer's
        # list ends within `length` positions beyond the number of products they have purchased.
        ranges = self.customers.frame.selectExpr(
            "customer_id",
            "0L AS first_listing",
            f"{sales_ranking.rows - 1} AS last_listing",
            f"{length} AS wanted",
        )
        scan_depth = (
            F.sum(size("listings")).over(Window.partitionBy("customer_id")) + length
        )
        packed_history = self.evaluated.history.packed.withColumn("reach", scan_depth)
        purchases = skew_safe_join(
            explode_listings(packed_history), sales_ranking, ["listing"]
        ).where("place < reach")
        candidates = first_unbought_listings(
            ranges, purchases.selectExpr("customer_id", "place AS listing")
        )
        ranked = top_k(candidates, ["customer_id"], ["listing"], length)
        positions = ranked.selectExpr("customer_id", "rank", "listing AS place")
        return skew_safe_join(positions, sales_ranking, ["place"]).select(
            "customer_id", "rank", "product"
        )

    def score(
        self, recommendations_by_method: Mapping[str, DataFrame], cutoffs: Sequence[int]
    ) -> DataFrame:
        """Compute ranking metrics: (method, k, customers, hits, precision, recall, hit_rate, ndcg)."""
        recommendations = reduce(
            DataFrame.union,
            (
                df.select(lit(method).alias("method"), "customer_id", "product", "rank")
                for method, df in recommendations_by_method.items()
            ),
        )
        ideal_dcg_values = list(
            accumulate(1 / math.log2(position + 2) for position in range(max(cutoffs)))
        )
        ideal_dcg = element_at(lit(ideal_dcg_values), expr("int(least(k, targets))"))
        exploded_cutoffs = explode(lit(list(cutoffs)))
        customer_metrics = (
            recommendations.join(self.targets, ["customer_id", "product"], "left_semi")
            .withColumn("k", exploded_cutoffs)
            .where("rank <= k")
            .groupBy("method", "k", "customer_id")
            .agg(count("*").alias("hits"), expr("sum(1 / log2(rank + 1)) AS gain"))
            .join(self.customers.lookup, "customer_id")
            .withColumn("ndcg", col("gain") / ideal_dcg)
        )
        # Add a placeholder row per method and cutoff so that those with no hits stay in the result.
        placeholders = recommendations.sparkSession.range(1).select(
            explode(lit(list(recommendations_by_method))).alias("method")
        )
        num_customers = f"{self.customers.rows}L"
        return (
            customer_metrics.unionByName(
                placeholders.withColumn("k", exploded_cutoffs), allowMissingColumns=True
            )
            .groupBy("method", "k")
            .agg(
                expr(f"{num_customers} AS customers"),
                expr("zeroifnull(sum(hits)) AS hits"),
                expr(
                    f"try_divide(zeroifnull(sum(hits)), k * {num_customers}) AS precision"
                ),
                expr(
                    f"try_divide(zeroifnull(sum(hits / targets)), {num_customers}) AS recall"
                ),
                expr(f"try_divide(count(hits), {num_customers}) AS hit_rate"),
                expr(f"try_divide(zeroifnull(sum(ndcg)), {num_customers}) AS ndcg"),
            )
        )
