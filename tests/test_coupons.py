"""Tests for coupon allocation from top-ranked candidates, with fallback to lower-ranked ones."""

import pytest

from basketweave.operators import coupons
from basketweave.plans import campaigns
from basketweave.runtime.staging import materialize, written
from tests.compare import assert_rows_equal
from tests.shops import utc_datetime, write_dataset

# Synthetic data: every eligible customer bought tea, which is equally associated with five other classes.
PRODUCT_NAMES = ["bun", "cake", "honey", "jam", "milk"]
PRODUCT_MASTER = [
    (name, [name.upper(), name.title()]) for name in [*PRODUCT_NAMES, "tea"]
]
RECEIPTS = [(customer_id, ["tea", "tea", None]) for customer_id in range(6)]
RECEIPTS += [(None, [*PRODUCT_NAMES, "tea"])] * 6 + [
    (6, []),
    (7, None),
    (8, ["bag fee"]),
]


@pytest.fixture
def tea_shop(tmp_path) -> str:
    baskets = [
        (i, customer_id, 1, None, utc_datetime(1), items)
        for i, (customer_id, items) in enumerate(RECEIPTS)
    ]
    return write_dataset(
        tmp_path, baskets=baskets * 2, product_categories=PRODUCT_MASTER
    )


def test_materializes_only_top_candidates_and_falls_back_to_lower_ranks(
    spark, tea_shop, monkeypatch
):
    def allocate_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return coupons.allocate(candidates, *args)

    candidate_counts = []
    monkeypatch.setattr(campaigns, "allocate", allocate_spy)
    allocations_df = campaigns.allocate_coupons(spark, tea_shop, coupons_per_customer=1)
    assert_rows_equal(
        allocations_df.select("customer_id", "product"), enumerate(PRODUCT_NAMES)
    )
    assert candidate_counts == [6 * 3]


def test_allocates_nothing_without_coupons_or_products(spark, tea_shop, tmp_path):
    assert_rows_equal(
        campaigns.allocate_coupons(spark, tea_shop, coupons_per_customer=0), []
    )
    assert_rows_equal(
        campaigns.allocate_coupons(spark, write_dataset(tmp_path / "empty")), []
    )


def test_priority_cutoffs_use_single_scan_without_shuffle(spark):
    claims_df = spark.range(7).selectExpr(
        "if(id < 5, 'Tea', 'Jam') AS subclass", "id AS priority"
    )
    cutoffs_df = coupons._find_priority_cutoffs(materialize(claims_df, written), 3)
    plan = cutoffs_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert_rows_equal(cutoffs_df, [("Tea", 2, 5)])
