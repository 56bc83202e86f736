"""Pair counts for subclass rules, maintained incrementally as the basket table is corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from basketweave.maintenance.changes import ChangingTable
from basketweave.maintenance.uploads import CountedBaskets
from basketweave.operators.catalog import Catalog
from basketweave.operators.cooccurrence import add_counts, count_category_pairs
from basketweave.operators.purchases import build_basket_contents
from basketweave.operators.rules import (
    meets_rule_thresholds,
    compute_pair_statistics,
    with_rule_measures,
)
from basketweave.runtime.staging import materialize
from basketweave.settings import Thresholds
from basketweave.sources.stored import CountTable

SCHEMA = "lhs string, rhs string, freq bigint"
VERSION_PREFIX = "baskets-"


class UploadedRuleCounts:
    """Persisted subclass pair counts for baskets as uploaded, ignoring later corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = CountTable(spark, f"{folder}/counts", SCHEMA, ["lhs", "rhs"])
        self.counted = CountedBaskets(self.table, f"{folder}/counted")

    def add(self, uploads: DataFrame, catalog: Catalog) -> None:
        """Upsert pair counts for `uploads`, skipping baskets that were already counted."""
        new_baskets = materialize(
            self.counted.uncounted(build_basket_contents(uploads, catalog))
        )
        if new_baskets.rows:
            counts = count_category_pairs(new_baskets.frame, catalog, ["subclass"])
            self.table.upsert(self.counted.stage("uploads", new_baskets.frame), counts)


class RuleCounts:
    """Persisted subclass pair counts, including per-subclass counts and the basket total."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = CountTable(spark, folder, SCHEMA, ["lhs", "rhs"])

    def counted_version(self) -> int:
        """Return the last basket table version applied to the counts."""
        labels = self.table.labels()
        return int(labels[-1].removeprefix(VERSION_PREFIX)) if labels else 0

    def catch_up(self, baskets: ChangingTable, catalog: Catalog) -> bool:
        """Update the counts incrementally. Return False if they are already up to date.

        Only baskets that changed since the last call are processed: their previous contents are
        subtracted and their current contents are added.
        """
        applied_version = self.counted_version()
        current_version = baskets.rows.version()
        if applied_version == current_version:
            return False

        def build_signed_contents(df: DataFrame, sign: int) -> DataFrame:
            return build_basket_contents(df, catalog).withColumn("sign", lit(sign))

        contents = build_signed_contents(baskets.changed_after(applied_version), +1)
        if applied_version:
            changed_keys = materialize(
                baskets.rows.keys_changed_after(applied_version)
            ).lookup
            contents = contents.union(
                build_signed_contents(baskets.read(changed_keys, applied_version), -1)
            )
        counts = count_category_pairs(contents, catalog, ["subclass"], ["sign"])
        deltas = add_counts(counts.withColumn("freq", expr("freq * sign")))
        return self.table.upsert(
            f"{VERSION_PREFIX}{current_version}", deltas.where("freq != 0")
        )


def compare_rules(
    old_counts: DataFrame, new_counts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Diff the rules from two pair count tables, labeling each 'kept', 'added' or 'dropped'."""
    combined = old_counts.selectExpr("*", "true AS is_old").union(
        new_counts.selectExpr("*", "false AS is_old")
    )
    pivoted = combined.groupBy("lhs", "rhs").agg(
        expr("sum(if(is_old, freq, 0)) AS old"), expr("sum(if(is_old, 0, freq)) AS new")
    )
    # Every pair gets an old and a new row, with a count of 0 where it does not occur.
    aligned = pivoted.unpivot(["lhs", "rhs"], ["old", "new"], "side", "freq")
    statistics = with_rule_measures(compute_pair_statistics(aligned, ["side"]))
    flagged_rules = statistics.withColumn("holds", meets_rule_thresholds(thresholds))
    agg_exprs = [
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for name in ("freq", "confidence", "holds")
        for side in ("old", "new")
    ]
    status = "CASE WHEN NOT old_holds THEN 'added' WHEN new_holds THEN 'kept' ELSE 'dropped' END"
    return (
        flagged_rules.groupBy("lhs", "rhs")
        .agg(*agg_exprs)
        .where("old_holds OR new_holds")
        .withColumn("status", expr(status))
        .select(
            "lhs",
            "rhs",
            "status",
            "old_freq",
            "new_freq",
            "old_confidence",
            "new_confidence",
        )
    )
