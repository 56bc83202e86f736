"""Reports on sales across the category hierarchy and on unmatched basket entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from basketweave.operators.joins import skew_safe_join
from basketweave.operators.matching import nearest_products
from basketweave.operators.purchases import (
    explode_distinct_entries,
    deduplicate_baskets,
    scans,
    count_unknown_entries,
)
from basketweave.operators.rollup import compute_category_rollup
from basketweave.operators.versions import count_monthly_purchases_as_of
from basketweave.plans.shop import RetailDataset
from basketweave.runtime.staging import Measured, materialize


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sales metrics for every node of the category hierarchy.

    Returns (level, class, subclass, product, purchases, baskets, customers, penetration), where
    penetration is the node's share of all baskets. Nodes with no sales report zeros.
    """
    dataset = RetailDataset(spark, data_dir)
    return compute_category_rollup(dataset.baskets(), dataset.catalog)


def categorize_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly purchases by each product's category as of the purchase time.

    Returns (month, class, subclass, purchases, moved); moved counts purchases whose category is
    different or missing in the original product master.
    """
    dataset = RetailDataset(spark, data_dir)
    entries = explode_distinct_entries(
        deduplicate_baskets(dataset.baskets("bought_at IS NOT NULL"))
    )
    master = dataset.table("product_categories")
    changes = dataset.table("category_changes")
    return count_monthly_purchases_as_of(entries, master, changes)


def _load_master_products(dataset: RetailDataset) -> Measured:
    return materialize(
        dataset.table("product_categories").selectExpr("product", "true AS is_listed")
    )


def unknown_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries that match no known product, with the reason and number of dropped baskets.

    Returns (entry, reason, scans, baskets, customers, lost_baskets). The reason is 'uncategorized'
    for a product in the master without a valid category path, otherwise 'unlisted'.
    """
    dataset = RetailDataset(spark, data_dir)
    entries = count_unknown_entries(dataset.baskets(), dataset.catalog.listings)
    return entries.join(
        _load_master_products(dataset).lookup, "product", "left"
    ).selectExpr(
        "product AS entry",
        "if(is_listed, 'uncategorized', 'unlisted') AS reason",
        *entries.columns[1:],
    )


def match_unknown_products(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match entries missing from the master to the nearest known product by edit distance.

    Returns (entry, product, distance, tied, baskets). Matching ignores case and leading or trailing
    spaces, and tied counts the products at the minimum distance.
    """
    dataset = RetailDataset(spark, data_dir)
    unlisted = (
        skew_safe_join(
            scans(dataset.baskets()),
            _load_master_products(dataset),
            ["product"],
            "left_anti",
        )
        .where("product IS NOT NULL")
        .groupBy(col("product").alias("entry"))
        .agg(count_distinct("basket_id").alias("baskets"))
    )
    matches = nearest_products(unlisted, dataset.catalog.listings.frame, max_distance)
    return matches.select("entry", "product", "distance", "tied", "baskets")
