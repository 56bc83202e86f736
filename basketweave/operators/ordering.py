"""Row indexing and top-k selection without moving a large table into a single partition."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from basketweave.runtime.staging import Measured, checkpointed

SortKeys = Sequence[Column | str]


def index_sorted_runs(
    df: DataFrame,
    run_cols: list[str],
    index_col: str,
    order_by: SortKeys | None = None,
    hold: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Add a 0-based row index, assuming each run is contiguous and sorted within one partition.

    Runs are file splits or sorted ranges, identified by `run_cols` and ordered by `order_by`. Only
    per-run metadata is collected to the driver; the rows are not shuffled. They are scanned twice,
    so `hold` must guarantee the same partitioning for both scans.
    """
    stable_df = hold(df.withColumn("_serial", monotonically_increasing_id()))
    run_stats = stable_df.groupBy(run_cols).agg(
        expr("count(*) AS size"), expr("min(_serial) AS first")
    )
    runs = (
        run_stats.withColumn("order", struct(*(order_by or run_cols)))
        .toArrow()
        .sort_by("order")
    )
    sizes = runs["size"].to_numpy()
    runs = runs.append_column(
        "_shift", pa.array(np.cumsum(sizes) - sizes - runs["first"])
    )
    offsets = Measured.from_arrow(df.sparkSession, runs.select([*run_cols, "_shift"]))
    indexed = stable_df.join(offsets.lookup, run_cols).withColumn(
        index_col, expr("_serial + _shift")
    )
    return indexed.drop("_serial", "_shift", *run_cols)


def with_row_index(
    table: DataFrame | Measured, order_by: SortKeys, index_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by `order_by`.

    A small `Measured` table is sorted in a single task; any other input is range-partitioned.
    """
    if isinstance(table, Measured):
        if table.is_small:
            sorted_df = table.compact.sortWithinPartitions(*order_by)
            return sorted_df.withColumn(index_col, monotonically_increasing_id())
        table = table.frame
    ranges = table.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return index_sorted_runs(
        ranges.withColumn("_range", spark_partition_id()), ["_range"], index_col
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: SortKeys, k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank`.

    For k up to 1000, Spark limits each group to `k` rows per partition before the shuffle, so
    skewed groups do not inflate the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).where(f"rank <= {k}")
