"""Scale the shuffle partition count with input size to keep task sizes bounded.

By default, Spark sizes shuffle partitions by compressed bytes. Numeric rows compress well and
baskets are exploded after the shuffle, so a task's hash tables are dozens of times that size.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from basketweave.runtime.files import get_file_size

# About 250,000 receipts in Parquet.
FILE_BYTES_PER_TASK = 8 * 1024 * 1024


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from input file sizes; return 0 if `df` has no input files."""
    file_sizes = (
        get_file_size(df.sparkSession, unquote(uri)) for uri in df.inputFiles()
    )
    return math.ceil(sum(file_sizes) / FILE_BYTES_PER_TASK)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by `keys`, using `num_partitions` only if it exceeds the default parallelism."""
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)
