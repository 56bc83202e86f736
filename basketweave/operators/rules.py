"""Association rules with one item on each side.

These rules need only item and pair counts, so they can be mined in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from basketweave.functions.shares import meets_min_share, min_count
from basketweave.operators.cooccurrence import symmetrize_pairs, count_pairs_among
from basketweave.operators.joins import skew_safe_join
from basketweave.runtime.staging import materialize
from basketweave.settings import Thresholds

RULE_MEASURES = ["freq", "support", "confidence", "lift"]


def filter_frequent_pairs(
    counts: DataFrame, support: float, group_cols: Sequence[str]
) -> DataFrame:
    """Filter materialized pair counts to those meeting the minimum `support` in their group.

    Rule mining needs only these counts. Groups with a null in `group_cols` are dropped.
    """
    totals = counts.where("lhs IS NULL AND rhs IS NULL").selectExpr(
        *group_cols, "freq AS total"
    )
    counts_with_totals = skew_safe_join(counts, materialize(totals), list(group_cols))
    return counts_with_totals.where(meets_min_share("freq", support, "total")).drop(
        "total"
    )


def compute_pair_statistics(
    counts: DataFrame, group_cols: Sequence[str] = (), is_directed: bool = False
) -> DataFrame:
    """Return (*group_cols, lhs, rhs, freq, lhs_freq, rhs_freq, total) for each ordered pair.

    Set `is_directed` for `count_transitions` output, but not for `count_pairs` output. A marginal
    count is the maximum of its row or column in the count matrix, which has one cell per item.
    """
    lhs_window = Window.partitionBy(*group_cols, "lhs")
    rhs_window = Window.partitionBy(*group_cols, "rhs")
    ordered_pairs = counts if is_directed else symmetrize_pairs(counts)
    marginals = {
        "rhs_freq": F.max("freq").over(rhs_window),
        "total": F.max("lhs_freq").over(rhs_window),
    }
    return (
        ordered_pairs.withColumn("lhs_freq", F.max("freq").over(lhs_window))
        .withColumns(marginals)
        .where("lhs IS NOT NULL AND rhs IS NOT NULL")
    )


def meets_rule_thresholds(thresholds: Thresholds = Thresholds()) -> Column:
    """Return a predicate on freq, lhs_freq and total that checks minimum support and confidence."""
    is_frequent = meets_min_share("freq", thresholds.support, "total")
    is_confident = meets_min_share("freq", thresholds.confidence, "lhs_freq")
    return expr("freq > 0") & is_frequent & is_confident


def with_rule_measures(statistics: DataFrame) -> DataFrame:
    """Add support, confidence and lift to rows with freq, lhs_freq, rhs_freq and total."""
    return statistics.selectExpr(
        "*",
        "try_divide(freq, total) AS support",
        "try_divide(freq, lhs_freq) AS confidence",
        "try_divide(try_divide(freq, lhs_freq), try_divide(rhs_freq, total)) AS lift",
    )


def select_rules(
    statistics: DataFrame,
    thresholds: Thresholds = Thresholds(),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return (*group_cols, lhs, rhs, freq, support, confidence, lift) rows meeting `thresholds`."""
    rules = with_rule_measures(statistics.where(meets_rule_thresholds(thresholds)))
    return rules.select(*group_cols, "lhs", "rhs", *RULE_MEASURES)


def mine_rules(counts: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Mine (lhs, rhs, freq, support, confidence, lift) rules from pair counts."""
    return select_rules(compute_pair_statistics(counts), thresholds)


def group_rules(rules: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (*group_cols, lhs, rhs), where rhs is the sorted list of consequents for lhs."""
    return rules.groupBy(*group_cols, "lhs").agg(
        sort_array(collect_list("rhs")).alias("rhs")
    )


def rules_from_lists(
    df: DataFrame, column: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules from the array `column` of any DataFrame, returning (lhs, lhs_freq, rhs, freqs).

    Null arrays and null elements are ignored, and each element counts once per array. `rhs` holds
    the sorted consequents and `freqs` their co-occurrence counts with `lhs`. Items below the
    minimum support are pruned before pairs are generated.
    """
    array_col = col(f"`{column.replace('`', '``')}`")
    arrays = df.where(array_col.isNotNull()).select(
        array_distinct(array_compact(array_col))
    )
    transactions = materialize(arrays.toDF("items"))
    by_item = transactions.frame.select(explode("items").alias("id")).groupBy("id")
    item_counts = by_item.agg(count("*").alias("freq"))
    frequent = materialize(
        item_counts.where(f"freq >= {min_count(thresholds.support, transactions.rows)}")
    )
    pairs = symmetrize_pairs(
        count_pairs_among(transactions.frame, frequent)
    ).withColumn("total", lit(transactions.rows))
    statistics = skew_safe_join(
        pairs, frequent.select("id AS lhs", "freq AS lhs_freq"), ["lhs"]
    )
    return (
        statistics.where(meets_rule_thresholds(thresholds))
        .groupBy("lhs", "lhs_freq")
        .agg(sort_array(collect_list(struct("rhs", "freq"))).alias("rules"))
        .selectExpr("lhs", "lhs_freq", "rules.rhs AS rhs", "rules.freq AS freqs")
    )
