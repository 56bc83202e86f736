"""Cluster scalability tests: physical plans, broadcasts, data skew and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id

from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k, with_row_index
from basketweave.plans import estimates, patterns
from basketweave.plans.shop import HAS_CUSTOMER_ID, RetailDataset
from basketweave.runtime.staging import (
    BROADCAST_LIMIT_SETTING,
    materialize,
    get_checkpoint_folder,
)
from tests.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("without_broadcasts", "without_slow_operators")
@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_frequent_product_pairs,
    ],
)
def test_non_sql_jobs_return_same_rows_without_broadcasts(
    spark, odd_shop, configure, job
):
    rows_without_broadcast = collect_sorted_rows(job(spark, odd_shop))
    configure(BROADCAST_LIMIT_SETTING, 10**7)
    assert_rows_equal(job(spark, odd_shop), rows_without_broadcast)


def test_derived_table_is_measured_when_size_bound_exceeds_broadcast_limit(
    spark, configure
):
    table = materialize(spark.range(100))
    configure(BROADCAST_LIMIT_SETTING, 2 * table.size_bytes)
    wide_df = table.frame.selectExpr("id", "id AS again")
    union_df = table.frame.union(table.frame)
    assert (
        table.bounding(wide_df, added_bytes=8).size_bytes
        == materialize(wide_df).size_bytes
    )
    assert not table.bounding(union_df.union(table.frame), copies=3).is_small


def test_purchases_use_one_shuffle_with_column_pruning_and_filter_pushdown(
    spark, odd_shop, plan_of
):
    plan = plan_of(RetailDataset(spark, odd_shop).purchases(HAS_CUSTOMER_ID))
    assert plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Sort|ObjectHashAggregate", plan)
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(customer_id\)", plan)
    assert "struct<basket_id:bigint,customer_id:bigint,groceries:array<string>>" in plan


def test_serving_fitted_model_requires_no_shuffle(spark, odd_shop, plan_of):
    plan = plan_of(RetailDataset(spark, odd_shop).recommender().recommend())
    assert not re.search(r"\bExchange\b", plan)


def test_top_k_applies_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_k(spark.range(99).withColumn("key", col("id") % 2), ["key"], ["id"], 3)
    )
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_row_index_is_contiguous_across_partitions(spark):
    indexed_df = with_row_index(spark.range(5000).repartition(4), [desc("id")], "place")
    assert_rows_equal(indexed_df, [(row_id, 4999 - row_id) for row_id in range(5000)])


def test_table_is_broadcast_only_within_size_limit(spark, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = materialize(spark.range(100).withColumn("text", repeat(lit("x"), 1000)))
    assert table.size_bytes > 100 * 1000
    configure(BROADCAST_LIMIT_SETTING, table.size_bytes)
    assert "BroadcastHashJoin" in plan_of(spark.range(9).join(table.lookup, "id"))
    configure(BROADCAST_LIMIT_SETTING, table.size_bytes - 1)
    assert "BroadcastHashJoin" not in plan_of(spark.range(9).join(table.lookup, "id"))
    with pytest.raises(ValueError):
        table.fetch()
    assert (
        table.select("id AS key").size_bytes == 800
        and not table.select("id", "text").is_small
    )


@pytest.mark.parametrize(
    "job", [patterns.frequent_itemsets, patterns.purchase_sequences]
)
def test_candidates_over_broadcast_limit_are_not_collected_to_driver(
    spark, odd_shop, configure, monkeypatch, job
):
    def guarded_to_arrow(df: DataFrame):
        assert "pattern" not in df.columns
        return original_to_arrow(df)

    expected = collect_sorted_rows(job(spark, odd_shop, 0.2))
    original_to_arrow = type(spark.range(1)).toArrow
    assert expected
    configure(BROADCAST_LIMIT_SETTING, 0)
    with monkeypatch.context() as patch:
        patch.setattr("basketweave.operators.patterns.BLOCK_BYTES", 2000)
        patch.setattr(type(spark.range(1)), "toArrow", guarded_to_arrow)
        result_df = job(spark, odd_shop, 0.2)
    assert_rows_equal(result_df, expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    key_expr = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 7 END AS key"
    skewed_df = spark.range(4000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    assert_rows_equal(
        skew_safe_join(skewed_df, materialize(lookup_df), ["key"], how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(4000, numPartitions=16).selectExpr("7L AS id")
    joined_df = skew_safe_join(skewed_df, materialize(spark.range(10)), ["id"])
    assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_checkpoint_dir_comes_from_session_config(spark):
    checkpoint_dir = get_checkpoint_folder(spark)
    assert Path(checkpoint_dir.removeprefix("file:")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert get_checkpoint_folder(spark) == checkpoint_dir


def test_configured_checkpoint_dir_overrides_spark_context_setting(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_folder(spark)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
