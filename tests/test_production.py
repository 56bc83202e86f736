"""End-to-end jobs match their steps run individually, including reruns on additional data."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from basketweave.plans import campaigns, shop_sql
from basketweave.plans.evaluation_sql import AFFINITY_WEIGHT_TRIALS
from basketweave.plans.recommendations_sql import STORE_RECOMMENDATIONS
from basketweave.plans.upkeep_sql import CHANGED_CATEGORIES, CORRECTED_BASKETS
from basketweave.runtime.staging import BROADCAST_LIMIT_SETTING
from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb
from tests.shops import utc_datetime, odd_tables, write_dataset


def fetch(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return [
            tuple(row.values())
            for row in connection.sql(sql).to_arrow_table().to_pylist()
        ]


def write_manually_cleaned_dataset(output_dir) -> str:
    """Write a cleaned copy of the edge-case dataset and return its path.

    Drops invalid baskets, applies basket corrections and category changes, and fixes typos.
    """
    tables = odd_tables()
    valid_baskets = [
        row
        for row in tables["baskets"]
        if any(row[5] or []) and row[3] and row[3] <= row[4]
    ]
    ingested_dir = write_dataset(
        output_dir / "ingested", **{**tables, "baskets": valid_baskets}
    )
    product_master = fetch(CHANGED_CATEGORIES, ingested_dir)
    listed_products = {row[0] for row in product_master + tables["product_categories"]}

    def correct_typo(entry):
        if entry is None or entry in listed_products or len(entry) > 50:
            return entry
        candidates = (row[0] for row in product_master if row[2])
        distances = {
            name: brute_force.edit_distance(entry.strip().lower(), name)
            for name in candidates
        }
        best_matches = [
            name
            for name, distance in distances.items()
            if distance == min(distances.values()) <= 2
        ]
        return best_matches[0] if len(best_matches) == 1 else entry

    corrected_baskets = fetch(CORRECTED_BASKETS, ingested_dir)
    baskets = [
        (*row[:4], utc_datetime(1), list(map(correct_typo, row[4] or [])))
        for row in corrected_baskets
    ]
    cleaned_tables = {
        "baskets": baskets,
        "product_categories": [row[:2] for row in product_master],
    }
    return write_dataset(output_dir / "cleaned", **{**tables, **cleaned_tables})


@pytest.mark.parametrize("per_customer, limit", [(2, 10**7), (0.5, 10**7), (2, 3000)])
def test_coupon_allocation_matches_sequential_greedy_scan(
    spark, odd_shop, configure, per_customer, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    ranked_candidates_sql = f"""WITH {shop_sql.PURCHASE_CTES}
        SELECT customer_id, product, class, subclass, similarity
        FROM {shop_sql.unbought_products_sql(shop_sql.similarities())} WHERE round(similarity, 9) > 0
        ORDER BY round(similarity, 9) DESC, customer_id, product"""
    customers = {row["customer_id"] for row in brute_force.purchases(odd_shop)} - {None}
    subclasses = {
        subclass for _, subclass in brute_force.read_known_products(odd_shop).values()
    }
    quota = math.ceil(per_customer * len(customers) / len(subclasses))
    subclass_counts = Counter()
    allocations = {}
    for row in fetch(ranked_candidates_sql, odd_shop):
        if row[0] not in allocations and subclass_counts[row[3]] < quota:
            allocations[row[0]] = row
            subclass_counts[row[3]] += 1
    assert max(subclass_counts.values()) == quota
    assert_rows_equal(
        campaigns.allocate_coupons(spark, odd_shop, per_customer), allocations.values()
    )
