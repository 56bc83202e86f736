"""Jobs that mine pairwise association rules, with one item on each side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    lit,
)

from basketweave.functions.dates import utc_month
from basketweave.operators.cooccurrence import (
    add_counts,
    symmetrize_pairs,
    count_category_pairs,
    count_transitions,
)
from basketweave.operators.cross_levels import cross_level_statistics
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.pair_graph import GraphThresholds
from basketweave.operators.purchases import (
    CATEGORY_LEVELS,
    deduplicate_baskets,
    aggregate_daily_visits,
)
from basketweave.operators.rules import (
    filter_frequent_pairs,
    meets_rule_thresholds,
    mine_rules,
    compute_pair_statistics,
    rules_from_lists,
    select_rules,
    with_rule_measures,
)
from basketweave.plans.shop import HAS_CUSTOMER_ID_AND_TIMESTAMP, RetailDataset
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import checkpointed, materialize
from basketweave.settings import Thresholds


def class_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine association rules between classes.

    Returns (lhs, rhs, freq, support, confidence, lift), where freq counts baskets containing both.
    """
    return mine_rules(RetailDataset(spark, data_dir).pair_counts("class"), thresholds)


def subclass_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine association rules between subclasses.

    Returns (lhs, rhs, freq, support, confidence, lift). Subclasses are keyed by name alone, even if
    the same name occurs under multiple classes.
    """
    return mine_rules(
        RetailDataset(spark, data_dir).pair_counts("subclass"), thresholds
    )


def product_rules(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(support=0.001),
) -> DataFrame:
    """Mine association rules between products, using exact counts over baskets of any size.

    Returns (lhs, rhs, freq, support, confidence, lift).
    """
    graph = RetailDataset(spark, data_dir).product_graph(
        GraphThresholds(min_support=thresholds.support)
    )
    return select_rules(graph.statistics(), thresholds)


def rules_from_list_column(
    spark: SparkSession,
    data_dir: str,
    receipts: Thresholds = Thresholds(),
    orders: Thresholds = Thresholds(confidence=0.15),
) -> DataFrame:
    """Mine rules from receipt entries and from order brands, without a category table.

    Returns (source, lhs, lhs_freq, rhs, freqs), one row per source and antecedent. For a custom
    array column, call `basketweave.rules_from_lists`.
    """
    dataset = RetailDataset(spark, data_dir)

    def mine_brand_rules() -> DataFrame:
        brands = materialize(
            dataset.table("part").selectExpr("p_partkey AS l_partkey", "p_brand")
        )
        lines = skew_safe_join(
            dataset.table("lineitem"), brands, ["l_partkey"], "left", is_stored=True
        )
        order_brands = lines.groupBy("l_orderkey").agg(
            collect_set("p_brand").alias("brands")
        )
        return rules_from_lists(order_brands, "brands", orders)

    receipt_rules, order_rules = run_concurrently(
        spark,
        lambda: rules_from_lists(
            deduplicate_baskets(dataset.baskets()), "groceries", receipts
        ),
        mine_brand_rules,
    )
    tagged_receipt_rules = receipt_rules.selectExpr("'receipts' AS source", "*")
    return tagged_receipt_rules.union(order_rules.selectExpr("'orders'", "*"))


def cross_level_rules(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules across hierarchy levels, such as from a product to a class other than its own.

    Returns (lhs_level, lhs, rhs_level, rhs, freq, confidence, lift).
    """
    dataset = RetailDataset(spark, data_dir)
    statistics = cross_level_statistics(
        dataset.baskets(), dataset.catalog, thresholds.support
    )
    return select_rules(statistics, thresholds).selectExpr(
        "lhs.level AS lhs_level",
        "lhs.name AS lhs",
        "rhs.level AS rhs_level",
        "rhs.name AS rhs",
        "freq",
        "confidence",
        "lift",
    )


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    supports_per_mille: Sequence[int] = (1, 5, 10, 20, 50),
    confidences_pct: Sequence[int] = (20, 40, 60, 80),
) -> DataFrame:
    """Count class and subclass rules for each threshold combination, computing pair counts once.

    Returns (level, support_per_mille, confidence_pct, rules, left_sides, mean_lift).
    """

    def with_threshold_grid(df: DataFrame) -> DataFrame:
        df = df.withColumn("support_per_mille", explode(lit(list(supports_per_mille))))
        return df.withColumn("confidence_pct", explode(lit(list(confidences_pct))))

    dataset = RetailDataset(spark, data_dir)
    counts = materialize(count_category_pairs(dataset.contents(), dataset.catalog))
    pairs = with_rule_measures(compute_pair_statistics(counts.compact, ["level"]))
    rules = with_threshold_grid(pairs).where(
        "freq * 1000 >= support_per_mille * total AND freq * 100 >= confidence_pct * lhs_freq"
    )
    # Add a placeholder row per combination so that those with no rules still appear in the output.
    placeholders = with_threshold_grid(
        spark.range(1).select(explode(lit(list(CATEGORY_LEVELS))).alias("level"))
    )
    return (
        rules.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(placeholders.columns)
        .agg(
            count("lhs").alias("rules"),
            count_distinct("lhs").alias("left_sides"),
            avg("lift").alias("mean_lift"),
        )
    )


def rules_by_store(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine subclass rules per store; local_only flags those that fail the thresholds chain-wide.

    Returns (store_id, lhs, rhs, freq, support, confidence, chain_confidence, local_only).
    """
    group_keys = ["store_id"]
    counts = checkpointed(
        RetailDataset(spark, data_dir).pair_counts("subclass", store_id=col("store_id"))
    )
    store_stats = compute_pair_statistics(
        filter_frequent_pairs(counts, thresholds.support, group_keys), group_keys
    )
    chain_stats = with_rule_measures(
        compute_pair_statistics(add_counts(counts))
    ).select(
        "lhs",
        "rhs",
        col("confidence").alias("chain_confidence"),
        (~meets_rule_thresholds(thresholds)).alias("local_only"),
    )
    rules = select_rules(store_stats, thresholds, group_keys).drop("lift")
    return rules.join(chain_stats, ["lhs", "rhs"]).select(
        *rules.columns, *chain_stats.columns[2:]
    )


def rule_stability(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate each overall subclass rule by month to identify seasonal and declining rules.

    Returns (lhs, rhs, month, freq, support, confidence, holds); holds indicates whether the rule
    meets the thresholds in that month.
    """
    group_keys = ["month"]
    monthly_counts = RetailDataset(spark, data_dir).pair_counts(
        "subclass", month=utc_month("bought_at")
    )
    counts = materialize(monthly_counts, months=collect_set("month"))
    rules = select_rules(compute_pair_statistics(add_counts(counts.frame)), thresholds)
    months = explode(lit(counts.totals["months"]).cast("array<date>"))
    rule_months = materialize(rules.select("lhs", "rhs", months.alias("month")))

    def select_counts(condition: str, keys: list[str], alias: str) -> DataFrame:
        return (
            symmetrize_pairs(counts.frame)
            .where(condition)
            .select(*keys, col("freq").alias(alias))
        )

    keys = ["month", "lhs", "rhs"]
    pairs = select_counts("true", keys, "freq").join(
        rule_months.lookup, keys, "left_semi"
    )
    return (
        rule_months.frame.join(materialize(pairs).lookup, keys, "left")
        .join(
            counts.lookup_of(select_counts("rhs IS NULL", keys[:2], "lhs_freq")),
            keys[:2],
            "left",
        )
        .join(
            counts.lookup_of(
                select_counts("lhs IS NULL AND rhs IS NULL", group_keys, "total")
            ),
            group_keys,
        )
        .fillna(0, ["freq", "lhs_freq"])
        .select(
            *rule_months.frame.columns,
            "freq",
            expr("freq / total AS support"),
            expr("try_divide(freq, lhs_freq) AS confidence"),
            meets_rule_thresholds(thresholds).alias("holds"),
        )
    )


def next_visit_rules(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = Thresholds(confidence=0.25),
) -> DataFrame:
    """Mine rules from the subclasses in one visit to those in the same customer's next visit.

    Returns (lhs, rhs, freq, support, confidence, lift). A visit is everything a customer bought on
    one UTC day. The same subclass can appear on both sides of a rule.
    """
    next_items = lead("items").over(Window.partitionBy("customer_id").orderBy("day"))
    transitions = (
        aggregate_daily_visits(
            RetailDataset(spark, data_dir).scans(HAS_CUSTOMER_ID_AND_TIMESTAMP)
        )
        .withColumn("next_items", next_items)
        .where("next_items IS NOT NULL")
    )
    counts = count_transitions(transitions, "items", "next_items")
    return select_rules(compute_pair_statistics(counts, is_directed=True), thresholds)
