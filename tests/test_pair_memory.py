"""Tests that pair counting uses bounded Python memory per task, regardless of partition size."""

import tracemalloc

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketweave.operators import cooccurrence
from basketweave.operators.catalog import Catalog
from basketweave.runtime.staging import materialize


@pytest.fixture
def peak_megabytes(spark, monkeypatch):
    """Return an accumulator summing each `mapInArrow` task's peak Python and NumPy memory in MB."""
    dataframe_cls = type(spark.range(1))
    peak_accumulator = spark.sparkContext.accumulator(0.0)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_accumulator.add(tracemalloc.get_traced_memory()[1] / 1e6)
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map_in_arrow)
    return peak_accumulator


def make_single_partition_itemsets(
    spark, num_sets: int, set_size: int, num_items: int
) -> DataFrame:
    items_sql = ", ".join(
        f"(id + {offset}) % {num_items}" for offset in range(set_size)
    )
    return spark.range(num_sets, numPartitions=1).selectExpr(
        "id", f"array({items_sql}) AS items"
    )


def sum_pair_frequencies(counts_df: DataFrame) -> int:
    return counts_df.where("rhs IS NOT NULL").agg(F.sum("freq")).first()[0]


def test_memory_is_bounded_with_many_groups(spark, peak_megabytes):
    itemsets_df = make_single_partition_itemsets(spark, 400_000, 8, 200).withColumn(
        "copies", expr("id % 200")
    )
    assert (
        sum_pair_frequencies(cooccurrence.count_pairs(itemsets_df, ["copies"]))
        == 400_000 * 28
    )
    assert 0 < peak_megabytes.value < 100


def test_memory_is_bounded_with_large_itemsets_and_many_products(spark, peak_megabytes):
    itemsets_df = make_single_partition_itemsets(spark, 100_000, 20, 5000)
    products = materialize(spark.range(5000))
    assert (
        sum_pair_frequencies(cooccurrence.count_pairs_among(itemsets_df, products))
        == 100_000 * 190
    )
    assert 0 < peak_megabytes.value < 100


def test_memory_is_bounded_for_category_pairs_with_many_baskets(spark, peak_megabytes):
    catalog_exprs = [
        "string(id) AS product",
        "'Class' AS class",
        "string(id) AS subclass",
    ]
    catalog = Catalog.from_products(
        spark.range(200, numPartitions=1).selectExpr(*catalog_exprs)
    )
    baskets_df = make_single_partition_itemsets(spark, 500_000, 8, 200).toDF(
        "basket_id", "listings"
    )
    assert (
        sum_pair_frequencies(cooccurrence.count_category_pairs(baskets_df, catalog))
        == 500_000 * 28
    )
    assert 0 < peak_megabytes.value < 100
