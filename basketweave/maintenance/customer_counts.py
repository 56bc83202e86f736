"""Incrementally maintained per-customer counts used to build customer vectors."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from basketweave.functions.dates import utc_month
from basketweave.maintenance.uploads import CountedBaskets
from basketweave.operators.catalog import Catalog
from basketweave.operators.purchases import (
    build_basket_contents,
    count_subclasses,
    explode_purchases,
)
from basketweave.runtime.files import list_folder
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.partitions import repartition_by_keys
from basketweave.runtime.staging import materialize, new_staging_path
from basketweave.sources.stored import CountTable

SCHEMA = (
    "customer_id bigint, subclass string, purchases bigint, baskets bigint, "
    "first_load date, last_load date"
)

# Bounds task memory: the aggregation holds up to one hash table entry per purchase.
PURCHASES_PER_TASK = 1_000_000


def _write_by_load(df: DataFrame) -> str:
    folder = new_staging_path(df.sparkSession, "loads")
    df.hint("rebalance", "load").write.partitionBy("load").parquet(folder)
    return folder


class CustomerCounts:
    """Purchase and basket counts per customer and subclass. A load is one month of uploads.

    A partial month can be ingested and rerun later; only its new baskets are added. A resent
    receipt keeps its upload time, so its duplicates always belong to the same load.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        aggregates = {"first_load": F.min, "last_load": F.max}
        keys = ["customer_id", "subclass"]
        self.table = CountTable(spark, f"{folder}/counts", SCHEMA, keys, aggregates)
        self.counted = CountedBaskets(self.table, f"{folder}/counted")

    def applied_loads(self) -> list[date]:
        """Return the start date of each fully or partially loaded month."""
        return [date.fromisoformat(load) for load in self.counted.loads()]

    def apply_loads(self, baskets: DataFrame, catalog: Catalog) -> None:
        """Upsert counts for new `baskets`, committing each load atomically, oldest first.

        All loads are aggregated in one pass, so a year's backfill reads the uploads only once.
        """
        spark = self.table.spark
        group_cols = ["customer_id", "load"]
        baskets_with_load = baskets.dropna(subset="customer_id").withColumn(
            "load", utc_month("uploaded_at")
        )
        incoming = materialize(
            build_basket_contents(baskets_with_load, catalog, group_cols),
            loads=collect_set("load"),
            purchases=expr("zeroifnull(sum(size(listings)))"),
        )
        loads = {load.isoformat() for load in incoming.totals["loads"]}
        new_baskets = self.counted.uncounted(incoming.frame, loads.__contains__)
        num_tasks = math.ceil(incoming.totals["purchases"] / PURCHASES_PER_TASK)
        purchases = explode_purchases(
            repartition_by_keys(new_baskets, ["basket_id"], num_tasks), catalog
        )
        counts = count_subclasses(purchases, group_cols, num_tasks)
        updates = counts.selectExpr("*", "load AS first_load", "load AS last_load")
        id_folder, count_folder = run_concurrently(
            spark,
            lambda: _write_by_load(new_baskets.select("basket_id", "load")),
            lambda: _write_by_load(updates),
        )
        for partition_dir in list_folder(spark, count_folder):
            if load := partition_dir.partition("load=")[2]:
                basket_ids = spark.read.schema("basket_id bigint").parquet(
                    f"{id_folder}/{partition_dir}"
                )
                load_counts = spark.read.schema(SCHEMA).parquet(
                    f"{count_folder}/{partition_dir}"
                )
                self.table.upsert(self.counted.stage(load, basket_ids), load_counts)

    def read(self) -> DataFrame:
        """Return (customer_id, subclass, purchases, baskets, first_load, last_load)."""
        return self.table.read()
