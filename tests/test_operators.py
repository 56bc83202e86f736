"""Tests that compare individual operators with brute-force results on edge-case inputs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col

from basketweave.functions.shares import meets_min_share, min_count
from basketweave.operators.audiences import find_audiences
from basketweave.operators.graphs import connected_components, find_strongest_chains
from basketweave.operators.lists import diversify
from basketweave.operators.overlaps import find_neighbours_by_overlap
from basketweave.operators.patterns import mine_itemset_rules
from basketweave.plans.networks import product_centrality
from basketweave.plans.recommendations_sql import PRODUCT_AUDIENCES
from basketweave.plans.reports import match_unknown_products
from basketweave.plans.shop import RetailDataset
from basketweave.runtime.staging import BROADCAST_LIMIT_SETTING, materialize
from basketweave.settings import Thresholds
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.shops import utc_datetime


def test_min_share_comparison_is_exact(spark):
    assert min_count(0.07, 100) == 7
    counts_df = spark.createDataFrame([(7, 100), (6, 100)], "part long, whole long")
    assert_rows_equal(
        counts_df.where(meets_min_share("part", 0.07, "whole")), [(7, 100)]
    )


def test_subclass_skipped_by_class_limit_is_selected_from_another_class(spark):
    candidates = [
        (1, "apple", "Fruit", "Pome", 9),
        (1, "lemon", "Fruit", "Citrus", 8),
        (1, "eco kiwi", "Fruit", "Organic", 7),
        (1, "eco milk", "Dairy", "Organic", 6),
        (1, "eco roll", "Bakery", "Organic", 5),
    ]
    candidates_df = spark.createDataFrame(
        candidates, ["customer", "product", "class", "subclass", "score"]
    )
    diversified_df = diversify(candidates_df, ["customer"], [-col("score")])
    assert_rows_equal(
        diversified_df.select("rank", "product"),
        [(1, "apple"), (2, "lemon"), (3, "eco milk")],
    )


def test_itemset_rules_match_fp_growth(spark):
    rng = random.Random(1)
    itemsets = [(rng.sample("abcdefgh", rng.randint(1, 7)),) for _ in range(128)]
    itemsets_df = spark.createDataFrame(itemsets, "items array<string>")
    expected_df = (
        FPGrowth(minSupport=0.0625, minConfidence=0.5).fit(itemsets_df).associationRules
    )
    metric_columns = ["support", "confidence", "lift"]
    assert_rows_equal(
        mine_itemset_rules(itemsets_df, Thresholds(0.0625, 0.5)).drop("freq"),
        collect_sorted_rows(
            expected_df.selectExpr(
                "sort_array(antecedent)", "consequent[0]", *metric_columns
            )
        ),
    )


def test_audiences_are_independent_of_candidate_pool_size(spark, odd_shop):
    audiences_df = find_audiences(
        RetailDataset(spark, odd_shop).recommender(), size=20, pool=24
    )
    assert_matches_sql(audiences_df, PRODUCT_AUDIENCES, odd_shop)


@pytest.mark.parametrize("long_sets, limit", [(1, 10**6), (5, 10**6), (5, 0)])
def test_aggregates_overlaps_across_owner_partitions(
    spark, configure, long_sets, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    rng = random.Random(2)
    itemsets = [range(start, 30) for start in range(long_sets)]
    itemsets += [rng.sample(range(31 - 2 * long_sets), 6) for _ in range(60)]
    rows = [(owner, item) for owner, items in enumerate(itemsets) for item in items]
    owner_counts = Counter(item for _, item in rows)
    expected = []
    for item in range(30):
        scored = [
            (rhs, overlap, overlap / math.sqrt(owner_counts[item] * owner_counts[rhs]))
            for (lhs, rhs), overlap in brute_force.pair_counts(itemsets).items()
            if lhs == item and overlap >= 3
        ]
        scored.sort(key=lambda row: (-round(row[2], 9), row[0]))
        expected += [(item, rank, *row) for rank, row in enumerate(scored[:4], 1)]
    item_lookup = materialize(spark.range(30).selectExpr("id", "id AS item"))
    owner_items_df = spark.createDataFrame(rows * 2)
    neighbours_df = find_neighbours_by_overlap(
        owner_items_df, item_lookup, 4, 3, pairs_per_task=900, longest_paired=10
    )
    assert_rows_equal(neighbours_df, expected)


def test_avoids_pair_expansion_for_oversized_itemset(spark):
    item_lookup = materialize(spark.range(300_000).selectExpr("id", "id AS item"))
    small_sets_df = spark.createDataFrame(
        [(owner, item) for owner in (1, 2) for item in (5, 299_999)]
    )
    neighbours_df = find_neighbours_by_overlap(
        item_lookup.frame.selectExpr("0L", "id").union(small_sets_df),
        item_lookup,
        10,
        3,
    )
    assert_rows_equal(neighbours_df, [(5, 1, 299_999, 3, 1.0), (299_999, 1, 5, 3, 1.0)])


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(300), 300)
    star = range(300, 400)
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:])]
    components = {}
    for node, component_id in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, ["lhs", "rhs"]))
    ):
        components.setdefault(component_id, []).append(node)
    assert sorted(components.values()) == [sorted(path), list(star)]


def test_long_rule_cycle_traversal_is_distributed_across_partitions(spark):
    cycle_df = spark.range(500).selectExpr(
        "id AS lhs", "(id + 1) % 500 AS rhs", "0.99D AS confidence"
    )
    chains_df = find_strongest_chains(cycle_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    is_correct = (
        "hops = pmod(target - source, 500) AND abs(strength - pow(0.99D, hops)) < 1e-9"
    )
    partition_sizes = [
        row[1] for row in chains_df.where(is_correct).groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 500 * 499
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


@pytest.mark.parametrize("limit", [10**6, 0])
def test_strongest_chain_can_differ_from_shortest_path(spark, configure, limit):
    configure(BROADCAST_LIMIT_SETTING, limit)
    rules = [(node, node + 1, 0.9) for node in range(6)] + [(0, 6, 0.4), (6, 0, 1.0)]
    chains_df = find_strongest_chains(
        spark.createDataFrame(rules, ["lhs", "rhs", "confidence"])
    )
    assert chains_df.count() == 7 * 6
    assert_rows_equal(
        chains_df.where("(source = 0 AND target = 6) OR (source = 6 AND target = 5)"),
        [(0, 6, 1, 0.9**6), (6, 5, 6, 0.9**5)],
    )


@pytest.mark.parametrize("longest_paired", [4, 1000])
def test_centrality_matches_exact_pagerank(spark, odd_shop, longest_paired):
    centrality_df = product_centrality(spark, odd_shop, longest_paired=longest_paired)
    products, strengths, centralities = zip(*collect_sorted_rows(centrality_df))
    pair_counts = brute_force.pair_counts(
        row["products"] for row in brute_force.purchases(odd_shop)
    )
    weights = np.array(
        [[pair_counts[lhs, rhs] for rhs in products] for lhs in products]
    )
    coefficients = np.eye(len(products)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(coefficients, np.full(len(products), 0.15 / len(products)))
    assert set(products) == {product for product, _ in pair_counts}
    assert list(strengths) == weights.sum(axis=0).tolist()
    assert centralities == pytest.approx(exact, rel=0.001)


def test_fuzzy_matches_unknown_products_and_counts_baskets(spark, odd_shop):
    def count_baskets_with(entry: str) -> int:
        rows = brute_force.read_rows(odd_shop, "baskets")
        return len(
            {row["basket_id"] for row in rows if entry in (row["groceries"] or ())}
        )

    edit_distances = {"MILK DAIRY 0": 0, " milk dairy 0\t": 0, "milk dary 0": 1}
    assert_rows_equal(
        match_unknown_products(spark, odd_shop).where("length(entry) > 1"),
        [
            (entry, "milk dairy 0", distance, 1, count_baskets_with(entry))
            for entry, distance in edit_distances.items()
        ],
    )
