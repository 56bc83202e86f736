"""Streaming jobs that maintain purchase records and aggregate counts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unix_micros

from basketweave.functions.dates import utc_date
from basketweave.operators.catalog import Catalog
from basketweave.operators.purchases import (
    count_subclasses,
    deduplicate_baskets,
    explode_purchases,
    join_products,
)
from basketweave.operators.vectors import Spending, count_customer_purchases
from basketweave.runtime.parallel import run_concurrently
from basketweave.sources.stored import AppendTable, CountTable, KeyedTable
from basketweave.sources.tables import SCHEMAS
from basketweave.streaming.job import ReceiptJob, StreamJob

PURCHASE_SCHEMA = "basket_id bigint, product string, customer_id bigint, class string, subclass string"


class VocabularyStream(StreamJob):
    """Maintains (subclass, term_freq, baskets) from a stream of basket lines without IDs."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog
        schema = "subclass string, term_freq bigint, baskets bigint"
        self.counts = CountTable(spark, f"{folder}/counts", schema, ["subclass"])

    def update(self, batch: DataFrame, label: str) -> None:
        # The IDs only group a line's items; each file split is read in a deterministic order.
        baskets = batch.withColumn("basket_id", monotonically_increasing_id())
        counts = count_subclasses(join_products(baskets, self.catalog.listings))
        self.counts.upsert(label, counts.withColumnRenamed("purchases", "term_freq"))

    def result(self) -> DataFrame:
        return self.counts.read()


class PurchaseStream(ReceiptJob):
    """Appends each purchase exactly once as (basket_id, product, customer_id, class, subclass)."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder, catalog)
        self.purchases = AppendTable(spark, f"{folder}/purchases", PURCHASE_SCHEMA)

    def add_baskets(self, contents: DataFrame, label: str) -> None:
        self.purchases.append(label, explode_purchases(contents, self.catalog))

    def result(self) -> DataFrame:
        return self.purchases.read()


class DailyCountStream(ReceiptJob):
    """Maintains (day, subclass, purchases, baskets) for baskets uploaded within `grace_period`.

    Lateness is computed from each receipt's purchase and upload timestamps; a watermark would make
    it depend on other records. Late, undated and future-dated receipts are quarantined in
    `set_aside`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        grace_period: timedelta = timedelta(7),
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.grace = grace_period
        schema = "day date, subclass string, purchases bigint, baskets bigint"
        self.counts = CountTable(spark, f"{folder}/counts", schema, ["day", "subclass"])
        self.set_aside = KeyedTable(
            spark, f"{folder}/set_aside", SCHEMAS["baskets"], ["basket_id"]
        )

    def update(self, batch: DataFrame, label: str) -> None:
        delay = unix_micros("uploaded_at") - unix_micros("bought_at")
        is_on_time = delay.between(
            0, self.grace // timedelta(microseconds=1)
        ).eqNullSafe(True)
        run_concurrently(
            self.spark,
            partial(super().update, batch.where(is_on_time), label),
            partial(
                self.set_aside.replace,
                label,
                deduplicate_baskets(batch.where(~is_on_time)),
            ),
        )

    def add_baskets(self, contents: DataFrame, label: str) -> None:
        baskets = contents.withColumn("day", utc_date("bought_at")).repartition(
            "basket_id"
        )
        self.counts.upsert(
            label, count_subclasses(explode_purchases(baskets, self.catalog), ["day"])
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class CustomerVectorStream(ReceiptJob):
    """Maintains customer vectors as (customer_id, subclass, purchases, share, weight).

    Only counts are stored. Each receipt changes the mean shares and therefore every customer's
    weights, so shares and weights are computed at read time.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder, catalog)
        schema = "customer_id bigint, subclass string, amount bigint"
        self.counts = CountTable(
            spark, f"{folder}/counts", schema, ["customer_id", "subclass"]
        )

    def add_baskets(self, contents: DataFrame, label: str) -> None:
        purchases = explode_purchases(
            contents.where("customer_id IS NOT NULL"), self.catalog
        )
        self.counts.upsert(label, count_customer_purchases(purchases))

    def result(self) -> DataFrame:
        return Spending.from_amounts(self.counts.read()).relative()
