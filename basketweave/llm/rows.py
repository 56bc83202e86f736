"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

# Limits for salting skewed groups: the minimum target rows per salt and the overall salt budget.
MIN_ROWS_PER_SALT = 256
MAX_SALTS = 100_000

SAMPLE_RESOLUTION = 1 << 60


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, text) to allow column pruning. Null text becomes an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def get_column_index(df: DataFrame, col_name: str) -> int:
    """Return a column's index, ignoring its case in `df`. `col_name` must be lowercase."""
    return [column.lower() for column in df.columns].index(col_name)


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to _0, _1, ... to avoid collisions with an operator's internal columns."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def row_key_without_text(df: DataFrame, text_col: str) -> Column:
    """Build a JSON key that distinguishes rows with the same text, regardless of column types."""
    other_cols = [name for name in df.columns if name != text_col]
    return to_json(struct(*other_cols, isnull(text_col).alias("no_text")))


def sample_by_hash(df: DataFrame, key: Column, fraction: float) -> DataFrame:
    """Sample the rows whose hash `key` falls in the lowest `fraction` of its range."""
    return (
        df
        if fraction >= 1
        else df.where(pmod(key, SAMPLE_RESOLUTION) < fraction * SAMPLE_RESOLUTION)
    )


def bounded_sample(df: DataFrame, key: Column, num_rows: int, limit: int) -> DataFrame:
    """Sample up to `limit` of the `num_rows` rows in `df`, taking those with the lowest hash `key`.

    A map-side filter drops most rows, so only about `limit` rows are sorted.
    """
    candidates = sample_by_hash(
        df, key, (limit + 6 * math.sqrt(limit)) / max(num_rows, 1)
    )
    return candidates.orderBy(pmod(key, SAMPLE_RESOLUTION)).limit(limit)


def join_groups(
    members: DataFrame, groups: DataFrame, join_key: str, num_rows: int
) -> DataFrame:
    """Left-join `groups` (join_key, copies, ...) to the `num_rows` distinct rows of `members`.

    `copies` is a group's member count. Hot keys are salted in proportion to it, so no task has to
    process an entire large group. Only the hot keys are broadcast: at most `MAX_SALTS`.
    """
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(num_rows / MAX_SALTS))
    num_salts = ceil(col("copies") / rows_per_salt)
    hot_keys = groups.where(col("copies") > rows_per_salt).select(
        join_key, num_salts.alias("ways")
    )
    salt = pmod(xxhash64(*members.columns), coalesce("ways", lit(1)))
    salted = members.join(broadcast(hot_keys), join_key, "left").withColumn(
        "salt", salt
    )
    replicated = groups.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt", "ways")
