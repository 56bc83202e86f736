"""Compute exact totals for every node of the category tree.

Each node covers a range of listing IDs. Among a basket's sorted listings, exactly one is the first
occurrence in each node the basket overlaps: the one whose predecessor is below the range. Counting
first occurrences turns distinct counts into sums, so the root is no more skewed than a leaf.
Distinct customers are counted the same way.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    expr,
    grouping_id,
    lag,
    lit,
    try_divide,
)

from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.purchases import collect_item_sets, get_known_scans
from basketweave.runtime.staging import materialize

PATH = [*SHELF, "product"]
LEVEL_NAMES = ["total", *PATH]


def _count_first_occurrences(measure: str, condition: str = "true") -> list[Column]:
    return [
        expr(f"count_if({condition} AND previous < {level}_start) AS {level}_{measure}")
        for level in LEVEL_NAMES
    ]


def _sum_first_occurrences(measure: str) -> list[Column]:
    names = (f"{level}_{measure}" for level in LEVEL_NAMES)
    return [expr(f"zeroifnull(sum({name})) AS {name}") for name in names]


def _count_first_occurrences_by_listing(
    baskets: DataFrame, catalog: Catalog
) -> DataFrame:
    class_window, shelf_window = (Window.partitionBy(PATH[:depth]) for depth in (1, 2))
    range_starts = materialize(
        catalog.listings.compact.select(
            "listing",
            lit(0).alias("total_start"),
            F.min("listing").over(class_window).alias("class_start"),
            F.min("listing").over(shelf_window).alias("subclass_start"),
            col("listing").alias("product_start"),
        )
    )
    purchases = (
        collect_item_sets(
            get_known_scans(baskets, catalog.listings), "listing", ["customer_id"]
        )
        .selectExpr("customer_id", "sort_array(items) AS items")
        .selectExpr("*", "posexplode(items) AS (place, listing)")
        .selectExpr(
            "customer_id", "listing", "nvl(get(items, place - 1), -1) AS previous"
        )
    )
    grouped = skew_safe_join(purchases, range_starts, ["listing"]).groupBy(
        "customer_id", "listing"
    )
    customer_window = Window.partitionBy("customer_id").orderBy("listing")
    previous = lag("listing", default=-1).over(customer_window)
    customer_listings = grouped.agg(*_count_first_occurrences("baskets")).withColumn(
        "previous", previous
    )
    return (
        skew_safe_join(customer_listings, range_starts, ["listing"])
        .groupBy("listing")
        .agg(
            *_sum_first_occurrences("baskets"),
            *_count_first_occurrences("customers", "customer_id IS NOT NULL"),
        )
    )


def compute_category_rollup(baskets: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate purchases for every node of the category tree.

    Returns (level, class, subclass, product, purchases, baskets, customers, penetration).
    """
    first_occurrences = materialize(
        _count_first_occurrences_by_listing(baskets, catalog),
        baskets=F.sum("total_baskets"),
    )
    leaves = catalog.listings.compact.join(first_occurrences.lookup, "listing", "left")
    sums = [*_sum_first_occurrences("baskets"), *_sum_first_occurrences("customers")]
    depth = (len(PATH) - bit_count(grouping_id())).alias("depth")
    branches = leaves.groupingSets([PATH[:1], PATH[:2], PATH], *PATH).agg(depth, *sums)
    root = leaves.agg(lit(0).alias("depth"), *sums)

    def get_level_measure(measure: str) -> Column:
        return array(*(f"{level}_{measure}" for level in LEVEL_NAMES))[col("depth")]

    total_baskets = lit(first_occurrences.totals["baskets"]).cast("bigint")
    return branches.unionByName(root, allowMissingColumns=True).select(
        lit(LEVEL_NAMES)[col("depth")].alias("level"),
        *PATH,
        col("product_baskets").alias("purchases"),
        get_level_measure("baskets").alias("baskets"),
        get_level_measure("customers").alias("customers"),
        try_divide(get_level_measure("baskets"), total_baskets).alias("penetration"),
    )
