"""Tests for offer tables that exceed the broadcast threshold."""

from basketweave.plans.recommendations import diversify_offers
from basketweave.runtime.staging import BROADCAST_LIMIT_SETTING
from tests.compare import assert_rows_equal
from tests.shops import utc_datetime, write_dataset


def test_joins_large_offer_table_to_purchases_without_staging_line_items(
    spark, tmp_path, configure, written_plans
):
    customers = range(200)
    product_master = [("tea", ["Drinks", "Tea"]), ("soap", ["Home", "Soap"])]
    baskets = [
        (i, i, 1, utc_datetime(1), utc_datetime(1), ["tea", "tea", None])
        for i in range(0, 300, 2)
    ]
    offers = [
        (2 * customer + i, customer, product, utc_datetime(2), "app", 0, score, None)
        for customer in customers
        for i, (product, score) in enumerate([("tea", 0.9), ("soap", 0.5)])
    ]
    data_dir = write_dataset(
        tmp_path, baskets=baskets, product_categories=product_master, offers=offers
    )
    configure(BROADCAST_LIMIT_SETTING, 2000)
    expected_tea = [
        (customer, 1, "tea", "Drinks", "Tea", 0.9)
        for customer in customers
        if customer % 2
    ]
    expected_soap = [
        (customer, 1 + customer % 2, "soap", "Home", "Soap", 0.5)
        for customer in customers
    ]
    assert_rows_equal(diversify_offers(spark, data_dir), expected_tea + expected_soap)
    assert written_plans == []
