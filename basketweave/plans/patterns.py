"""Frequent pattern mining jobs: itemsets within baskets and sequences across visits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, explode, sort_array

from basketweave.operators import patterns
from basketweave.operators.purchases import (
    CATEGORY_LEVELS,
    collect_item_sets,
    encode_item_sets,
    aggregate_daily_visits,
)
from basketweave.plans.shop import HAS_CUSTOMER_ID_AND_TIMESTAMP, RetailDataset
from basketweave.runtime.staging import Measured, checkpointed, materialize
from basketweave.settings import Thresholds


def _mine_both_levels(
    dataset: RetailDataset,
    support: float,
    select_itemsets: Callable[[Measured], DataFrame],
) -> DataFrame:
    """Mine classes and subclasses together, encoding each by its minimum listing ID and level."""
    code_columns = {
        f"{level}_code": F.min("listing").over(Window.partitionBy(level))
        * len(CATEGORY_LEVELS)
        + depth
        for depth, level in enumerate(CATEGORY_LEVELS)
    }
    encoded_listings = materialize(
        dataset.catalog.listings.compact.withColumns(code_columns)
    )
    baskets = encode_item_sets(
        dataset.baskets(), encoded_listings.select("product", *code_columns)
    )
    transactions = baskets.select(
        explode(array(*(f"{code}s" for code in code_columns))).alias("items")
    )
    mined_itemsets = select_itemsets(
        patterns.mine_frequent_itemsets(transactions, support, len(CATEGORY_LEVELS))
    )

    stack_args = ", ".join(
        f"{level}_code, '{level}', {level}" for level in CATEGORY_LEVELS
    )
    names = encoded_listings.compact.selectExpr(
        f"stack({len(CATEGORY_LEVELS)}, {stack_args}) AS (code, level, name)"
    )
    return (
        mined_itemsets.withColumn("code", explode("itemset"))
        .join(
            encoded_listings.lookup_of(names.distinct(), copies=len(CATEGORY_LEVELS)),
            "code",
        )
        .groupBy("level", "itemset", "freq", "support")
        .agg(sort_array(collect_list("name")).alias("names"))
        .selectExpr(
            "level", "names AS itemset", "size(names) AS size", "freq", "support"
        )
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Mine the class itemsets and subclass itemsets that meet the minimum `support`.

    Returns (level, itemset, size, freq, support).
    """
    return _mine_both_levels(
        RetailDataset(spark, data_dir), support, lambda itemsets: itemsets.frame
    )


def maximal_itemsets(
    spark: SparkSession, data_dir: str, support: float = 0.01
) -> DataFrame:
    """Mine frequent itemsets with no frequent superset, which summarize typical shopping trips.

    Returns (level, itemset, size, freq).
    """
    itemsets = _mine_both_levels(
        RetailDataset(spark, data_dir), support, patterns.maximal_itemsets
    )
    return itemsets.drop("support")


def itemset_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine subclass association rules with antecedents of any size.

    Returns (antecedent, consequent, freq, support, confidence, lift).
    """
    transactions = collect_item_sets(RetailDataset(spark, data_dir).scans(), "subclass")
    return patterns.mine_itemset_rules(transactions, thresholds)


def basket_completion(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Predict each basket's missing subclasses from the rules whose antecedent it contains.

    Returns (basket_id, subclass, rules, confidence), where rules counts the `itemset_rules` that
    predict the subclass and confidence is their maximum confidence.
    """
    transactions = checkpointed(
        collect_item_sets(RetailDataset(spark, data_dir).scans(), "subclass")
    )
    predictions = patterns.apply_itemset_rules(
        transactions, patterns.mine_itemset_rules(transactions, thresholds)
    )
    return predictions.withColumnRenamed("consequent", "subclass")


def purchase_sequences(
    spark: SparkSession, data_dir: str, support: float = 0.3
) -> DataFrame:
    """Mine subclass sequences purchased by at least a `support` fraction of customers.

    Returns (sequence, length, customers, support). Each item must be purchased on a later day than
    the previous one; other purchases may occur in between.
    """
    scans = RetailDataset(spark, data_dir).scans(HAS_CUSTOMER_ID_AND_TIMESTAMP)
    return patterns.mine_frequent_sequences(aggregate_daily_visits(scans), support)
