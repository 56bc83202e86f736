"""Mine subclass association rules over sliding windows of the receipt stream."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, date_sub, explode, lit, struct

from basketweave.functions.dates import is_in_dates, shift_dates, utc_week
from basketweave.operators.catalog import Catalog
from basketweave.operators.cooccurrence import add_counts, count_category_pairs
from basketweave.operators.rules import (
    filter_frequent_pairs,
    compute_pair_statistics,
    select_rules,
)
from basketweave.runtime.staging import materialize
from basketweave.settings import Thresholds
from basketweave.sources.stored import CountTable, KeyedTable
from basketweave.streaming.job import ReceiptJob

COUNT_SCHEMA = "week date, lhs string, rhs string, freq bigint"
RULE_SCHEMA = "window_start date, lhs string, rhs string, freq bigint, support double, confidence double"


class SlidingRuleStream(ReceiptJob):
    """Maintains association rules for windows that start every Monday and span `weeks` weeks.

    Each basket is counted once, in its purchase week, and windows sum the weekly counts. Each batch
    recomputes the affected windows, so late data can still add or remove rules in past windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        weeks: int = 4,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.weeks = weeks
        self.thresholds = thresholds
        self.counts = CountTable(
            spark, f"{folder}/counts", COUNT_SCHEMA, ["week", "lhs", "rhs"]
        )
        self.rules = KeyedTable(spark, f"{folder}/rules", RULE_SCHEMA, ["window_start"])

    def add_baskets(self, contents: DataFrame, label: str) -> None:
        baskets = contents.where("bought_at IS NOT NULL").withColumn(
            "week", utc_week("bought_at")
        )
        pairs = count_category_pairs(baskets, self.catalog, ["subclass"], ["week"])
        counts = materialize(pairs.drop("level"), weeks=collect_set("week"))
        if counts.rows:
            self.counts.upsert(label, counts.frame)
            self._renew_windows(counts.totals["weeks"], label)

    def _renew_windows(self, weeks: list[date], label: str) -> None:
        group_cols = ["window_start"]
        offsets = range(0, 7 * self.weeks, 7)
        window_starts = sorted(shift_dates(weeks, [-offset for offset in offsets]))
        required_weeks = shift_dates(window_starts, offsets)
        containing_windows = array(*(date_sub("week", offset) for offset in offsets))
        # A pair can meet minimum support in a window only if it does in at least one of its weeks.
        pair = struct("lhs", "rhs").alias("pair")
        weekly_counts = (
            self.counts.read()
            .where(is_in_dates("week", required_weeks))
            .select("*", pair)
        )
        candidates = (
            filter_frequent_pairs(weekly_counts, self.thresholds.support, ["week"])
            .select("pair")
            .distinct()
        )
        windows = (
            weekly_counts.join(materialize(candidates).lookup, "pair", "left_semi")
            .withColumn("window_start", explode(containing_windows))
            .where(is_in_dates("window_start", window_starts))
        )
        rules = select_rules(
            compute_pair_statistics(add_counts(windows, group_cols), group_cols),
            self.thresholds,
            group_cols,
        )
        affected_windows = self.spark.range(1).select(
            explode(lit(window_starts)).alias("window_start")
        )
        self.rules.replace(label, rules, clear=affected_windows)

    def result(self) -> DataFrame:
        return self.rules.read()
