"""Candidate generation: find a customer's first unpurchased products without a cross join.

A shelf is a contiguous range of listing IDs, so its first unpurchased products are the first gaps
in the purchased IDs. The cost scales with purchases rather than customers times products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, row_number, when

from basketweave.operators.catalog import Catalog


def first_unbought_listings(ranges: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return a `listing` row for each of the first `wanted` IDs per range not in `purchases`.

    `ranges` has first_listing, last_listing and wanted. `purchases` has distinct rows of `listing`
    and the key columns of `ranges`.
    """
    keys = [name for name in purchases.columns if name != "listing"]
    range_window = Window.partitionBy(keys).orderBy("mark")
    # Add a sentinel just before each range so that a leading gap is detected like any other.
    boundaries = purchases.selectExpr(*keys, "listing AS mark").unionByName(
        ranges.selectExpr(*keys, "first_listing - 1 AS mark")
    )
    gaps = boundaries.select(
        "*",
        lead("mark").over(range_window).alias("next_mark"),
        (row_number().over(range_window) - 1).alias("bought_so_far"),
    ).where("next_mark IS NULL OR next_mark > mark + 1")
    gap_end = (
        "least(next_mark - 1, last_listing, first_listing + bought_so_far + wanted - 1)"
    )
    return (
        ranges.join(gaps, keys)
        .where(f"{gap_end} > mark")
        .selectExpr(
            *ranges.columns, f"explode(sequence(mark + 1, {gap_end})) AS listing"
        )
    )


def unbought_per_shelf(purchases: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the first unpurchased listing and the unpurchased count per customer and shelf.

    Takes distinct (customer_id, listing) and returns (customer_id, listing, unbought), omitting
    fully purchased shelves. Shelves with no purchases are gap-filled last to avoid shuffling them.
    """
    keys = ["customer_id", "shelf"]
    purchase_index = row_number().over(Window.partitionBy(keys).orderBy("listing")) - 1
    customer_window = Window.partitionBy("customer_id").orderBy("shelf")
    shelf_purchases = catalog.describe(purchases, "shelf", "first_listing")
    purchased_shelves = (
        (
            shelf_purchases.repartition("customer_id")
            if catalog.is_small
            else shelf_purchases
        )
        .withColumn(
            "has_no_hole_before", expr("listing - first_listing") == purchase_index
        )
        .groupBy(keys)
        .agg(
            expr("count(*) AS bought"), expr("count_if(has_no_hole_before) AS skipped")
        )
        .select(
            "customer_id",
            "bought",
            "skipped",
            col("shelf").alias("touched"),
            when(row_number().over(customer_window) == 1, 0)
            .otherwise(col("shelf"))
            .alias("since"),
            lead("shelf", default=catalog.shelves.rows)
            .over(customer_window)
            .alias("until"),
        )
    )
    all_shelves = purchased_shelves.selectExpr(
        "*", "explode(sequence(since, until - 1)) AS shelf"
    )
    return (
        catalog.describe_shelves(all_shelves, "first_listing", "last_listing")
        .selectExpr(
            "customer_id",
            "first_listing + if(shelf = touched, skipped, 0) AS listing",
            "last_listing - first_listing + 1 - if(shelf = touched, bought, 0) AS unbought",
        )
        .where("unbought > 0")
    )
