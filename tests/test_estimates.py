"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketweave.learning.neighbours import nearest_customers
from basketweave.plans import estimates
from basketweave.plans.recommendations_sql import CUSTOMER_SUBCLASS_SIMILARITY
from basketweave.plans.shop import RetailDataset
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["odd_shop", "sample_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_is_within_tolerance_and_purchase_counts_are_exact(spark, shop):
    categories = brute_force.read_known_products(shop)
    buyers = defaultdict(list)
    for basket in brute_force.purchases(shop):
        if basket["customer_id"] is not None and basket["bought_at"] is not None:
            for product in basket["products"]:
                for period in ("all", basket["bought_at"].strftime("%Y-%m")):
                    buyers[categories[product][1], period].append(basket["customer_id"])
    reach = collect_sorted_rows(estimates.approx_category_reach(spark, shop))
    assert [row[:3] for row in reach] == sorted(
        (*key, len(ids)) for key, ids in buyers.items()
    )
    for subclass, period, _, estimate in reach:
        exact = len(set(buyers[subclass, period]))
        assert estimate >= 1 and abs(estimate - exact) <= 0.05 * exact + 2


def test_frequent_pairs_are_all_found_and_never_overcounted(spark, configure, shop):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    baskets = [basket["products"] for basket in brute_force.purchases(shop)]
    exact_counts = {
        pair: n
        for pair, n in brute_force.pair_counts(baskets).items()
        if pair[0] < pair[1]
    }
    pairs_df = estimates.approx_frequent_product_pairs(spark, shop)
    approx_counts = {
        (lhs, rhs): freq for lhs, rhs, freq in collect_sorted_rows(pairs_df)
    }
    assert approx_counts.keys() >= {
        pair for pair, freq in exact_counts.items() if freq * 1000 >= len(baskets)
    }
    for pair, freq in approx_counts.items():
        assert exact_counts[pair] * 2000 >= len(baskets)
        assert 0 <= (exact_counts[pair] - freq) * 2000 <= len(baskets)


def test_sampled_rules_are_deterministic_and_within_tolerance(spark, shop):
    categories = brute_force.read_known_products(shop)
    itemsets = [
        {categories[name][1] for name in row["products"]}
        for row in brute_force.purchases(shop)
    ]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = brute_force.pair_counts(itemsets)
    rules = collect_sorted_rows(estimates.sampled_subclass_rules(spark, shop))
    assert rules
    for lhs, rhs, sample_size, lhs_sample_size, support, confidence in rules:
        true_support = pair_counts[lhs, rhs] / len(itemsets)
        assert abs(sample_size - len(itemsets) / 10) <= 1.5 * math.sqrt(len(itemsets))
        assert (
            abs(support - true_support)
            <= 5 * math.sqrt(true_support / sample_size) + 5 / sample_size
        )
        assert abs(
            confidence - pair_counts[lhs, rhs] / item_counts[lhs]
        ) <= 2.5 / math.sqrt(lhs_sample_size)
    assert_rows_equal(estimates.sampled_subclass_rules(spark, shop), rules)


def test_quantile_rank_error_is_within_half_a_percent(spark, shop):
    with connect_duckdb(shop) as conn:
        scores = conn.sql(CUSTOMER_SUBCLASS_SIMILARITY).df().dropna()
    exact_scores = {
        key: sorted(group.similarity)
        for key, group in scores.groupby(["class", "subclass"])
    }
    quantiles = collect_sorted_rows(estimates.approx_similarity_quantiles(spark, shop))
    assert len(quantiles) == 3 * len(exact_scores)
    for *category, percentile, num_customers, similarity in quantiles:
        values = exact_scores[tuple(category)]
        lower_bound = values[
            max(math.floor(num_customers * (percentile - 0.5) / 100), 1) - 1
        ]
        upper_bound = values[math.ceil(num_customers * (percentile + 0.5) / 100) - 1]
        assert num_customers == len(values)
        assert lower_bound - 1e-9 <= similarity <= upper_bound + 1e-9


def assert_approx_nearest_neighbours(actual_rows: list[tuple], data_dir: str) -> None:
    customer_ids, vectors = brute_force.compute_unit_customer_vectors(data_dir)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, 0)
    for customer_id, _, neighbour_id, similarity in actual_rows:
        exact = similarities[
            customer_ids.index(customer_id), customer_ids.index(neighbour_id)
        ]
        assert 0 < similarity == pytest.approx(exact)
    assert len({(row[0], row[2]) for row in actual_rows}) == len(actual_rows)
    assert {row[0] for row in actual_rows} == set(
        np.array(customer_ids)[similarities.any(axis=1)]
    )
    assert (
        sum(row[3] for row in actual_rows) >= 0.9 * np.sort(similarities)[:, -5:].sum()
    )


def test_similar_customers_approximate_exact_nearest_neighbours(spark, shop):
    assert_approx_nearest_neighbours(
        collect_sorted_rows(estimates.approx_similar_customers(spark, shop)), shop
    )


def test_nearest_customers_with_small_block_size(spark, sample_shop):
    vectors = RetailDataset(spark, sample_shop).spending().unit_vectors()
    assert_approx_nearest_neighbours(
        collect_sorted_rows(nearest_customers(vectors, block_size=32)), sample_shop
    )
