"""Mine frequent itemsets and sequences of any length, and derive association rules from itemsets.

Mining is level-wise, extending patterns by one item per pass. Candidates are sent to the data
partitions and only counts are returned, so task memory does not grow with the input. In contrast,
FP-growth and PrefixSpan shuffle all rows containing a given item or prefix to a single task.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from basketweave.functions.shares import min_count
from basketweave.kernels.support import count_itemsets, count_sequences
from basketweave.operators.cooccurrence import add_counts, symmetrize_pairs, count_pairs
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.rules import (
    RULE_MEASURES,
    meets_rule_thresholds,
    with_rule_measures,
)
from basketweave.runtime.staging import (
    Measured,
    checkpointed,
    materialize,
    broadcast_value,
)
from basketweave.settings import Thresholds

PatternCounter = Callable[..., np.ndarray]

BLOCK_BYTES = 64 << 20
COGROUP_KEYS = ["block", "page"]


def _count_patterns(
    batches: Iterable[pa.RecordBatch], table: pa.Table, count_fn: PatternCounter
) -> pa.Table:
    """Return (pattern, freq) for the patterns in `table` that occur in the batches."""
    patterns = table["pattern"].combine_chunks()
    freq = np.zeros(len(patterns), np.int64)
    if len(patterns):
        encoded = patterns.flatten().dictionary_encode()
        candidates = encoded.indices.to_numpy().reshape(len(patterns), -1)
        for batch in filter(len, batches):
            arrays, *weights = batch.columns
            freq += count_fn(
                arrays, encoded.dictionary, candidates, *map(np.asarray, weights)
            )
    return pa.table({"pattern": patterns, "freq": freq}).filter(freq > 0)


def _compute_partial_counts(
    df: DataFrame, candidates: Measured, count_fn: PatternCounter
) -> DataFrame:
    """Return partial (pattern, freq) counts for each partition or block of `df`.

    If the candidates are too large to broadcast, they are hashed into pages and the rows into
    blocks, both of bounded size. Every page is then cogrouped with every block on the executors.
    """
    schema = candidates.frame.selectExpr("pattern", "0L AS freq").schema.toNullable()
    if candidates.is_small:
        get_table = broadcast_value(df.sparkSession, candidates.fetch())
        return df.mapInArrow(
            lambda batches: _count_patterns(
                batches, get_table(), count_fn
            ).to_batches(),
            schema,
        )

    def count_cogroup(block: pa.Table, page: pa.Table) -> pa.Table:
        return _count_patterns(
            block.drop_columns(COGROUP_KEYS).to_batches(), page, count_fn
        ).cast(arrow_schema)

    def bucket_and_replicate(
        table: Measured, bucket_key: str, replica_key: str
    ) -> GroupedData:
        bucket_expr = (
            f"int(pmod(xxhash64(*), {num_buckets[bucket_key]})) AS {bucket_key}"
        )
        replica_expr = (
            f"explode(sequence(0, {num_buckets[replica_key] - 1})) AS {replica_key}"
        )
        return table.frame.selectExpr("*", bucket_expr, replica_expr).groupBy(
            COGROUP_KEYS
        )

    materialized = materialize(df)
    arrow_schema = to_arrow_schema(schema)
    sizes = zip(COGROUP_KEYS, (materialized.size_bytes, candidates.size_bytes))
    num_buckets = {name: size // BLOCK_BYTES + 1 for name, size in sizes}
    blocks = bucket_and_replicate(materialized, "block", "page")
    pages = bucket_and_replicate(candidates, "page", "block")
    return blocks.cogroup(pages).applyInArrow(count_cogroup, schema)


def _generate_next_candidates(frequent: Measured) -> DataFrame:
    """Self-join frequent patterns to generate candidates that are one item longer.

    A pattern can be frequent only if dropping its first or last item leaves a frequent pattern.
    """
    prefixes = frequent.frame.selectExpr(
        "slice(pattern, 2, size(pattern)) AS overlap", "pattern"
    )
    suffixes = frequent.select(
        "slice(pattern, 1, size(pattern) - 1) AS overlap",
        "slice(pattern, -1, 1) AS ending",
    )
    return prefixes.join(suffixes.lookup, "overlap").selectExpr(
        "concat(pattern, ending) AS pattern"
    )


def _mine_frequent_patterns(
    df: DataFrame,
    candidates: DataFrame,
    length: int,
    count_fn: PatternCounter,
    min_freq: int,
) -> DataFrame:
    """Return (pattern, freq) for frequent candidates of `length` and all longer frequent patterns.

    `df` has an array column, optionally followed by its occurrence count. Arrays shorter than the
    current pattern length cannot match and are skipped.
    """
    result = candidates.selectExpr("pattern", "0L AS freq").limit(0)
    while (current_candidates := materialize(candidates)).rows:
        eligible_rows = df.where(F.size(df.columns[0]) >= length)
        counts = _compute_partial_counts(
            eligible_rows, current_candidates, count_fn
        ).groupBy("pattern")
        frequent = materialize(
            counts.agg(F.sum("freq").alias("freq")).where(f"freq >= {min_freq}")
        )
        if not frequent.rows:
            break
        result = result.union(frequent.frame)
        candidates = _generate_next_candidates(frequent)
        length = length + 1
    return result


def mine_frequent_itemsets(
    transactions: DataFrame, support: float, sets_per_basket: int = 1
) -> Measured:
    """Find all sorted itemsets that meet the minimum `support` in the `items` column.

    Returns (itemset, freq, total, support). Identical transactions are aggregated first. To mine
    several item types in the same passes, provide one set of each type per basket.
    """
    grouped = transactions.groupBy(sort_array("items").alias("items"))
    weighted_sets = checkpointed(grouped.agg(count("*").alias("copies")))
    pairs = count_pairs(weighted_sets, ["copies"]).withColumn(
        "freq", expr("freq * copies")
    )
    counts = materialize(add_counts(pairs), sets=zeroifnull(F.max("freq")))
    total = counts.totals["sets"] // sets_per_basket
    min_freq = min_count(support, total)
    singles_and_pairs = counts.where(f"lhs IS NOT NULL AND freq >= {min_freq}").select(
        "if(rhs IS NULL, array(lhs), array(lhs, rhs)) AS pattern", "freq"
    )
    triples = _generate_next_candidates(singles_and_pairs.where("size(pattern) = 2"))
    frequent = singles_and_pairs.frame.union(
        _mine_frequent_patterns(weighted_sets, triples, 3, count_itemsets, min_freq)
    )
    return materialize(
        frequent.selectExpr(
            "pattern AS itemset",
            "freq",
            f"{total}L AS total",
            f"freq / {total} AS support",
        )
    )


def _explode_leave_one_out(itemsets: DataFrame) -> DataFrame:
    members = itemsets.withColumn("member", explode("itemset"))
    return members.withColumn("rest", expr("array_remove(itemset, member)"))


def maximal_itemsets(itemsets: Measured) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset."""
    subsets = (
        _explode_leave_one_out(itemsets.frame).selectExpr("rest AS itemset").distinct()
    )
    return itemsets.frame.join(materialize(subsets).lookup, "itemset", "left_anti")


def mine_itemset_rules(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules with an `antecedent` of any size and one `consequent`, and add their measures."""
    itemsets = mine_frequent_itemsets(transactions, thresholds.support)
    counts = itemsets.frame.select("itemset", "freq")
    item_counts = counts.where("size(itemset) = 1").selectExpr("itemset[0]", "freq")
    statistics = (
        _explode_leave_one_out(itemsets.frame.drop("support"))
        .join(itemsets.lookup_of(counts.toDF("rest", "lhs_freq")), "rest")
        .join(itemsets.lookup_of(item_counts.toDF("member", "rhs_freq")), "member")
    )
    rules = with_rule_measures(statistics.where(meets_rule_thresholds(thresholds)))
    return rules.selectExpr(
        "rest AS antecedent", "member AS consequent", *RULE_MEASURES
    )


def apply_itemset_rules(transactions: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (basket_id, consequent, rules, confidence) for predicted items not yet in a basket.

    Each rule's first antecedent item is its join key, so a basket is only checked against rules
    that it at least partially matches.
    """
    keyed_rules = materialize(
        rules.selectExpr(
            "antecedent[0] AS item", "antecedent", "consequent", "confidence"
        ),
        longest=expr("zeroifnull(max(size(antecedent)))"),
    )
    # Unroll the check per element so it uses codegen, which a higher-order function would not.
    antecedent_conditions = [
        f"(size(antecedent) <= {index} OR array_contains(items, get(antecedent, {index})))"
        for index in range(1, keyed_rules.totals["longest"])
    ]
    return (
        skew_safe_join(
            transactions.withColumn("item", explode("items")), keyed_rules, ["item"]
        )
        .where(
            " AND ".join(
                ["NOT array_contains(items, consequent)", *antecedent_conditions]
            )
        )
        .groupBy("basket_id", "consequent")
        .agg(count("*").alias("rules"), F.max("confidence").alias("confidence"))
    )


def mine_frequent_sequences(visits: DataFrame, support: float) -> DataFrame:
    """Find frequent sequences of two or more items bought on strictly increasing days.

    Takes (customer_id, day, items) and returns (sequence, length, customers, support). `support`
    is the minimum fraction of customers. A customer's timeline has at most one entry per day and
    item, regardless of purchase volume.
    """
    timeline = sort_array(collect_list(struct("day", "items")))["items"]
    timelines = materialize(
        visits.groupBy("customer_id").agg(timeline.alias("timeline"))
    )
    min_freq = min_count(support, timelines.rows)

    customer_items = timelines.frame.selectExpr(
        "array_distinct(flatten(timeline)) AS items"
    )
    frequent_pairs = count_pairs(customer_items).where(
        f"lhs IS NOT NULL AND freq >= {min_freq}"
    )
    pairs = symmetrize_pairs(frequent_pairs.withColumn("rhs", coalesce("rhs", "lhs")))
    candidates = pairs.selectExpr("array(lhs, rhs) AS pattern")
    frequent = _mine_frequent_patterns(
        timelines.frame.select("timeline"), candidates, 2, count_sequences, min_freq
    )
    return frequent.selectExpr(
        "pattern AS sequence",
        "size(pattern) AS length",
        "freq AS customers",
        f"freq / {timelines.rows} AS support",
    )
