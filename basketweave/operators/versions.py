"""Point-in-time lookup of a product's categories as of each purchase."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    expr,
    isnotnull,
    lead,
    struct,
    when,
)

from basketweave.functions.categories import class_and_subclass, is_valid_path
from basketweave.functions.dates import utc_month
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k
from basketweave.runtime.staging import materialize


def _parse_shelf() -> Column:
    return when(is_valid_path("categories"), struct(*class_and_subclass("categories")))


def count_monthly_purchases_as_of(
    purchases: DataFrame, master: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count (product, bought_at) rows by month and by the shelf valid at purchase time.

    Returns (month, class, subclass, purchases, moved); moved counts purchases whose shelf differs
    from the one in `master`. A purchase is joined only to its product's changes in the same month.
    The rest are resolved after aggregation, from the product's state at the end of each month
    with changes.
    """
    valid_changes = changes.where("kind IN ('upsert', 'delete')")
    deduplicated_changes = top_k(
        valid_changes, ["product", "changed_at"], [desc("change_id")], 1
    )
    product_month_window = Window.partitionBy(
        "product", utc_month("changed_at")
    ).orderBy("changed_at")
    versions = materialize(
        deduplicated_changes.select(
            col("product").alias("edited"),
            utc_month("changed_at").alias("edit_month"),
            col("changed_at").alias("valid_from"),
            lead("changed_at").over(product_month_window).alias("valid_to"),
            when(col("kind") == "upsert", _parse_shelf()).alias("shelf"),
        )
    )

    initial_versions = master.select(
        col("product").alias("edited"), _parse_shelf().alias("shelf")
    )
    month_end_versions = versions.frame.where("valid_to IS NULL").select(
        "edited", "edit_month", "shelf"
    )
    product_window = Window.partitionBy("edited").orderBy(asc_nulls_first("edit_month"))
    month_ranges = materialize(
        month_end_versions.unionByName(
            initial_versions, allowMissingColumns=True
        ).withColumn("last_month", lead("edit_month").over(product_window))
    )

    # Add an interval before a month's first change, so each purchase that month is in exactly one.
    leading_intervals = versions.frame.groupBy("edited", "edit_month").agg(
        F.min("valid_from").alias("valid_to")
    )
    intervals = versions.frame.unionByName(leading_intervals, allowMissingColumns=True)
    intervals = materialize(
        intervals.withColumnsRenamed({"edited": "product", "edit_month": "month"})
    )
    range_condition = """product = edited AND (edit_month IS NULL OR month > edit_month)
        AND (last_month IS NULL OR month <= last_month)"""
    dated_purchases = purchases.select(
        "product", "bought_at", utc_month("bought_at").alias("month")
    )
    counts = (
        skew_safe_join(dated_purchases, intervals, ["product", "month"], "left")
        .where("(bought_at >= valid_from AND bought_at < valid_to) IS NOT FALSE")
        .withColumns(
            {"is_edited": isnotnull("valid_from"), "edited_shelf": col("shelf")}
        )
        .groupBy("product", "month", "is_edited", "edited_shelf")
        .count()
    )
    return (
        counts.join(month_ranges.lookup, expr(range_condition), "left")
        .withColumn("shelf", expr("if(is_edited, edited_shelf, shelf)"))
        .where("shelf IS NOT NULL")
        .join(
            month_ranges.lookup_of(initial_versions.toDF("product", "original_shelf")),
            "product",
            "left",
        )
        .groupBy("month", "shelf.class", "shelf.subclass")
        .agg(
            F.sum("count").alias("purchases"),
            expr("sum(if(shelf <=> original_shelf, 0, count)) AS moved"),
        )
    )
