"""A lookup join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from basketweave.runtime.staging import Measured, materialize, written

# A key is hot if it has more than 1 / SALT_BUCKETS of the rows, and is salted across up to this
# many buckets. This also bounds the number of hot keys.
SALT_BUCKETS = 1000


def skew_safe_join(
    df: DataFrame,
    lookup_table: Measured,
    on: list[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join `lookup_table` to `df`, which may be skewed by a best seller or a shared store card.

    A small lookup table is broadcast to avoid shuffling `df`. Otherwise both sides are shuffled
    and hot keys are salted by row position. Detecting hot keys takes an extra pass over `df`, so it
    is materialized first. Set `is_stored` to skip this if `df` derives from materialized data
    without a shuffle.
    """
    if lookup_table.is_small:
        return df.join(lookup_table.lookup, on, how)
    df = df if is_stored else written(df)
    key_counts = materialize(df.groupBy(on).count(), total=F.sum("count"))
    hot_keys = key_counts.frame.where(
        col("count") * SALT_BUCKETS > (key_counts.totals["total"] or 0)
    )
    hot_keys = key_counts.lookup_of(
        hot_keys.select(*on, least("count", lit(SALT_BUCKETS)).alias("_salts"))
    )

    num_salts = coalesce("_salts", lit(1))
    has_null_key = expr(" OR ".join(f"`{key}` IS NULL" for key in on))
    salt = pmod("_salt", when(has_null_key, SALT_BUCKETS).otherwise(num_salts))
    hashed = df.withColumn("_salt", xxhash64(monotonically_increasing_id()))
    salted = hashed.join(hot_keys, on, "left").withColumn("_salt", salt).drop("_salts")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = (
        lookup_table.frame.join(hot_keys, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
