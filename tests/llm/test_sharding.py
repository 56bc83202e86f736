"""Test that the shuffle is lossless, balanced, deterministic and equivalent to Fisher-Yates."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from basketweave.llm import sharding
from basketweave.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_targets,
    write_shards,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    get_physical_plan,
)

SMALL_BUCKET = 20_000


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row[0] for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert [row[:2] for row in rows] == [
        (k, slot) for k, n in enumerate(sizes) for slot in range(n)
    ]


def test_fisher_yates_matches_in_place_swaps(spark):
    targets_df = spark.range(1, 200).select(
        swap_targets(col("id"), col("id")).alias("targets")
    )
    for targets, permutation in targets_df.select(
        "targets", fisher_yates(col("targets"))
    ).collect():
        expected = list(range(len(targets)))
        for i in reversed(range(len(targets))):
            expected[i], expected[targets[i]] = expected[targets[i]], expected[i]
        assert permutation == expected


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation = fisher_yates(swap_targets(lit(4), col("id"))).alias("order")
    counts = [
        row[1]
        for row in spark.range(12_000)
        .select(permutation)
        .groupBy("order")
        .count()
        .collect()
    ]
    assert len(counts) == 24 and 400 < min(counts) and max(counts) < 600


def test_shard_files_contain_all_rows_in_slot_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKETS_PER_RUN", 4)
    rows = make_edge_case_documents()
    output_dir = tmp_path / "shards"
    sharded_df = write_shards(
        make_dataframe(spark, rows), str(output_dir), 16, bucket_bytes=SMALL_BUCKET
    )
    assert_rows_equal(sharded_df.select("record.*"), rows)
    assert_balanced_and_contiguous(collect_sorted_rows(sharded_df), 16)
    for shard_dir in Path(output_dir).glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_shuffle_depends_on_seed_not_input_order_or_partitioning(spark):
    rows = [(doc_id, "same text") for doc_id in range(1500)]

    def get_shuffled_ids(rows, num_partitions, seed):
        sharded_df = shuffle_into_shards(
            make_dataframe(spark, rows, partitions=num_partitions), 4, seed, 100_000
        )
        return [record[0] for _, _, record in collect_sorted_rows(sharded_df)]

    baseline_ids = get_shuffled_ids(rows, 1, seed=0)
    assert baseline_ids == get_shuffled_ids(rows[::-1], 5, seed=0)
    assert (
        abs(
            np.corrcoef([range(1500), baseline_ids, get_shuffled_ids(rows, 1, seed=1)])
            - np.eye(3)
        ).max()
        < 0.1
    )


def test_duplicate_rows_do_not_skew_buckets(spark, without_broadcasts):
    rows = [(None, "crowd")] * 1500 + [(doc_id, "other") for doc_id in range(1500)]
    sharded_df = shuffle_into_shards(
        make_dataframe(spark, rows), 3, bucket_bytes=100_000
    )
    actual = collect_sorted_rows(sharded_df.withColumn("task", spark_partition_id()))
    assert Counter(row[2] for row in actual) == Counter(rows)
    assert_balanced_and_contiguous(actual, 3)
    assert max(Counter(row[3] for row in actual).values()) < 500
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_small_input_leaves_trailing_shards_empty(spark):
    docs_df = make_dataframe(spark, [(1, "a"), (2, None)])
    assert [
        row[:2] for row in collect_sorted_rows(shuffle_into_shards(docs_df, 16))
    ] == [(0, 0), (1, 0)]
    with pytest.raises(ValueError):
        shuffle_into_shards(docs_df, 0)
