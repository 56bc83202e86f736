"""A seeded, uniform shuffle of a corpus into equal shards, using only DataFrame functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random
permutation of all rows, which is split into shards whose row counts differ by at most one.

The order depends on row content, the seed and the bucket size, but not on input partitioning. All
rows are preserved unchanged, including duplicates and rows containing nulls.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.rows import (
    row_key_without_text,
    rename_by_position,
    get_column_index,
    text_or_empty,
)
from basketweave.runtime.staging import Measured, checkpointed, materialize

BUCKET_BYTES = 16 << 20

# Per-row memory overhead in a bucket, excluding the row's values.
ROW_OVERHEAD_BYTES = 256

# Duplicates share a hash, so rehash them by copy index if they exceed this fraction of a bucket.
HOT_KEY_SHARE = 1 / 64
COPIES_PER_BATCH = 1024

BUCKETS_PER_RUN = 4096


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def swap_targets(count: Column, *seeds: Column) -> Column:
    """Draw a uniform index from 0 to i for each Fisher-Yates step i over `count` items."""
    steps = sequence(lit(0), count - 1)
    return transform(steps, lambda step: pmod(xxhash64(*seeds, step), step + 1))


def fisher_yates(targets: Column) -> Column:
    """Return the permutation from swapping items i and targets[i], for i from the last down to 0.

    Spark arrays are immutable, so each swap would copy the array. The swaps are traced backwards
    instead, in O(n log n). Step i finalises position i with the item at its target. That is the
    original item, unless an earlier step t had the same target and moved the item from position t
    there. That item is resolved the same way, using a probe entry (t, t) among the sorted steps.
    A pointer is the index of the next entry to follow, or -1 - p for the original item p. The
    chains are resolved by pointer jumping.
    """

    def trace_swaps(targets: Column) -> Column:
        count = F.size(targets)

        def make_entry(pos: Column, step: Column, entry_id: Column) -> Column:
            return struct(
                pos.cast("int").alias("place"), step.alias("step"), entry_id.alias("n")
            )

        swaps = transform(targets, lambda target, step: make_entry(target, step, step))
        probes = transform(
            targets, lambda _, step: make_entry(step, step, count + step)
        )

        def build_pointers(entries: Column) -> Column:
            def make_pointer(entry: Column, index: Column) -> Column:
                previous = get(entries, index + 1)
                source = when(
                    previous["place"] == entry["place"], count + previous["step"]
                )
                return struct(
                    entry["n"], coalesce(source, -1 - entry["place"]).alias("to")
                )

            return sort_array(transform(entries, make_pointer))["to"]

        def jump_pointers(pointers: Column, _: Column) -> Column:
            return transform(
                pointers, lambda ptr: when(ptr >= 0, pointers[ptr]).otherwise(ptr)
            )

        iterations = sequence(lit(0), ceil(log2(count)))
        initial_pointers = _let(sort_array(concat(swaps, probes)), build_pointers)
        resolved = aggregate(iterations, initial_pointers, jump_pointers)
        return transform(F.slice(resolved, 1, count), lambda ptr: -1 - ptr)

    return _let(targets, trace_swaps)


def _build_shuffle_records(docs: DataFrame, seed: int) -> DataFrame:
    """Return (identity, record, draw, weight): each row with its seeded hash and size in memory."""
    text_col = f"_{get_column_index(docs, 'text')}"
    df = rename_by_position(docs)
    record = struct(*(df[i].alias(name) for i, name in enumerate(docs.columns)))
    row_key = struct(
        text_or_empty(text_col).alias("text"),
        row_key_without_text(df, text_col).alias("rest"),
    )
    size_bytes = octet_length("identity.text").cast("long") + octet_length(
        "identity.rest"
    )
    return df.select(row_key.alias("identity"), record.alias("record")).withColumns(
        {
            "draw": xxhash64(lit(seed), "identity"),
            "weight": size_bytes + ROW_OVERHEAD_BYTES,
        }
    )


def _rehash_hot_keys(records: DataFrame, hot_keys: Measured) -> DataFrame:
    """Return (draw, record) for rows matching `hot_keys`, with a new hash for each duplicate."""
    duplicate_counts = checkpointed(
        records.join(hot_keys.lookup, "draw", "left_semi")
        .groupBy("draw", "identity")
        .agg(first("record").alias("record"), F.count("*").alias("copies"))
    )
    batch_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_BATCH))
    copy_indices = sequence(
        "first", least(col("first") + COPIES_PER_BATCH, "copies") - 1
    )
    return (
        duplicate_counts.select(
            "draw", "record", "copies", explode(batch_starts).alias("first")
        )
        .repartition("draw", "first")
        .select("draw", "record", explode(copy_indices).alias("copy"))
        .select(xxhash64("draw", "copy").alias("draw"), "record")
    )


def _compute_bucket_offsets(counts: DataFrame) -> DataFrame:
    """Return row offsets (bucket, before) as a two-level prefix sum of (bucket, copies)."""
    counts = counts.withColumn("run", expr(f"bucket DIV {BUCKETS_PER_RUN}"))

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("copies").over(window) - col("copies")

    runs = counts.groupBy("run").agg(F.sum("copies").alias("copies"))
    runs = runs.select(
        "run", exclusive_prefix_sum(Window.orderBy("run")).alias("before_run")
    )
    offset_in_run = exclusive_prefix_sum(Window.partitionBy("run").orderBy("bucket"))
    return counts.join(runs, "run").select(
        "bucket", (offset_in_run + runs.before_run).alias("before")
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return (shard, slot, record): each row of `docs` as a struct, with its shuffled position.

    Slots start at 0 in each shard. With fewer rows than shards, the last shards are empty. A task
    holds several copies of one bucket in memory, so scale `bucket_bytes` with executor memory.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records = _build_shuffle_records(docs, seed)
    key_stats = materialize(
        records.groupBy("draw").agg(
            F.count("*").alias("copies"), F.sum("weight").alias("weight")
        ),
        copies=F.sum("copies"),
        weight=F.sum("weight"),
    )
    num_buckets = max(1, math.ceil((key_stats.totals["weight"] or 0) / bucket_bytes))
    bucket = pmod("draw", lit(num_buckets)).cast("int").alias("bucket")

    is_hot = (col("copies") > 1) & (col("weight") > bucket_bytes * HOT_KEY_SHARE)
    hot_keys = materialize(key_stats.frame.where(is_hot).select("draw"))
    hashed = records.select("draw", "record")
    counts = key_stats.frame.where(~is_hot).drop("weight")
    if hot_keys.rows:
        rehashed = _rehash_hot_keys(records, hot_keys)
        hashed = hashed.join(hot_keys.lookup, "draw", "left_anti").union(rehashed)
        counts = counts.union(rehashed.select("draw", lit(1)))
    bucket_counts = checkpointed(
        counts.groupBy(bucket).agg(F.sum("copies").alias("copies"))
    )

    def compare_by_hash(left: Column, right: Column) -> Column:
        return (
            when(left.draw < right.draw, -1)
            .when(left.draw > right.draw, 1)
            .otherwise(0)
        )

    sorted_entries = array_sort(collect_list("entry"), compare_by_hash)
    order = fisher_yates(swap_targets(F.size("held"), lit(seed), col("bucket")))
    shuffled = (
        hashed.select(bucket, struct("draw", "record").alias("entry"))
        .unionByName(_compute_bucket_offsets(bucket_counts), allowMissingColumns=True)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_entries.alias("held"), F.max("before").alias("before"))
        .select(
            "before", posexplode(transform(order, lambda k: col("held")[k]["record"]))
        )
        .selectExpr("before + pos AS place", "col AS record")
    )

    size, remainder = divmod(key_stats.totals["copies"] or 0, shards)
    in_larger_shard = f"place < {remainder * (size + 1)}L"
    adjusted_pos = f"(place - {remainder})"
    return shuffled.selectExpr(
        f"int(if({in_larger_shard}, place DIV {size + 1}L, {adjusted_pos} DIV {size or 1}L)) AS shard",
        f"if({in_larger_shard}, place % {size + 1}L, {adjusted_pos} % {size or 1}L) AS slot",
        "record",
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle `docs`, write them to a new `folder` partitioned by shard, and read them back.

    Each file holds consecutive slots in order, and files are numbered in slot order.
    """
    sharded = shuffle_into_shards(docs, shards, seed, bucket_bytes)
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.parquet(folder, compression="zstd")
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .select(*sharded.columns)
    )
