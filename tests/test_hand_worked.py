"""Tests that compare reports with hand-calculated results on small synthetic datasets."""

import math

import pytest

from basketweave import Thresholds, rules_from_lists
from basketweave.plans import evaluation, recommendations, reports
from basketweave.sources.order_lines import OrderColumnMapping
from tests.compare import assert_rows_equal
from tests.shops import utc_datetime, write_dataset

PRODUCT_MASTER = [
    ("apple", ["Fruit", "Pome"]),
    ("pear", ["Fruit", "Pome"]),
    ("quince", ["Fruit", "Pome"]),
    ("lime", ["Fruit", "Citrus"]),
    ("tea", ["Drinks", "Tea"]),
]


@pytest.fixture
def shop_of(tmp_path):
    """Return a dataset factory taking receipts (customer, store, time, products) and extra tables."""

    def make_dataset(*receipts, **tables) -> str:
        baskets = [
            (i, *row[:3], row[2], row[3].split()) for i, row in enumerate(receipts)
        ]
        return write_dataset(
            tmp_path, product_categories=PRODUCT_MASTER, baskets=baskets * 2, **tables
        )

    return make_dataset


def test_replenishment_is_due_between_one_and_two_purchase_intervals(spark, shop_of):
    days = {
        "apple": (1, 11, 21),
        "tea": (1, 3, 5),
        "lime": (10, 20, 30),
        "pear": (12, 22),
    }
    data_dir = shop_of(
        *((1, 1, utc_datetime(10, day), name) for name in days for day in days[name])
    )
    assert_rows_equal(
        recommendations.replenishment_reminders(spark, data_dir),
        [(1, "apple", 3, 10.0, 11)],
    )


def test_ranks_substitutes_by_store_sales_then_chain_sales_then_name(spark, shop_of):
    gaps = [
        (1, "apple"),
        (2, "apple"),
        (3, "quince"),
        (3, "pear"),
        (3, "tea"),
        (3, "unlisted"),
    ]
    data_dir = shop_of(
        (1, 1, utc_datetime(1), "pear"),
        *[(1, None, utc_datetime(1), "quince")] * 2,
        store_gaps=gaps,
    )
    assert_rows_equal(
        recommendations.store_substitutes(spark, data_dir),
        [
            (1, "apple", "pear", 1),
            (2, "apple", "quince", 0),
            (3, "pear", "apple", 0),
            (3, "quince", "apple", 0),
            (3, "tea", None, 0),
        ],
    )


def test_holdout_metrics_for_one_customer_with_two_first_time_purchases(spark, shop_of):
    # Only one subclass has sales, so all fruit scores tie and the ranking is lime, pear, tea.
    data_dir = shop_of(
        (1, 1, utc_datetime(1), "apple"), (1, 1, utc_datetime(12), "apple pear quince")
    )
    metrics_df = evaluation.holdout_evaluation(spark, data_dir, cutoffs=(1, 2))
    rank_2_discount = 1 / math.log2(3)
    assert_rows_equal(
        metrics_df.where("method = 'similarity'").drop("method"),
        [
            (1, 1, 0, 0.0, 0.0, 0.0, 0.0),
            (2, 1, 1, 0.5, 0.5, 1.0, rank_2_discount / (1 + rank_2_discount)),
        ],
    )


def test_explanations_report_top_contributing_subclass(spark, shop_of):
    # The only customer has weight 1 in both subclasses, which contribute 1 and 0.5 to the pear score.
    explanations_df = recommendations.explain_recommendations(
        spark, shop_of((1, 1, utc_datetime(1), "apple lime"))
    )
    assert_rows_equal(
        explanations_df,
        [
            (1, 1, "pear", "Pome", "same_subclass", 2 / 3, "known_subclass"),
            (1, 2, "tea", None, None, None, "new_class"),
        ],
    )


def test_assigns_category_as_of_purchase_time(spark, shop_of):
    changes = [
        (1, "tea", utc_datetime(2, 10), "upsert", ["Drinks", "Hot"]),
        (2, "tea", utc_datetime(4), "delete", None),
    ]
    purchase_times = (
        utc_datetime(1),
        utc_datetime(2, 9),
        utc_datetime(2, 10),
        utc_datetime(3),
        utc_datetime(4),
    )
    data_dir = shop_of(
        *((1, 1, bought_at, "tea tea") for bought_at in purchase_times),
        category_changes=changes,
    )
    expected = [(1, "Tea", 0), (2, "Tea", 0), (2, "Hot", 1), (3, "Hot", 1)]
    assert_rows_equal(
        reports.categorize_as_of(spark, data_dir),
        [
            (utc_datetime(month).date(), "Drinks", subclass, 1, reclassified)
            for month, subclass, reclassified in expected
        ],
    )


def test_rollup_counts_distinct_baskets_and_customers_per_level(spark, shop_of):
    data_dir = shop_of(
        (1, 1, utc_datetime(1), "apple pear lime"),
        (1, 1, utc_datetime(2), "apple"),
        (None, 1, utc_datetime(3), "tea"),
    )
    totals_df = (
        reports.category_rollup(spark, data_dir)
        .where("product IS NULL")
        .drop("level", "product")
    )
    assert_rows_equal(
        totals_df,
        [
            (None, None, 5, 3, 1, 1.0),
            ("Drinks", None, 1, 1, 0, 1 / 3),
            ("Drinks", "Tea", 1, 1, 0, 1 / 3),
            ("Fruit", None, 4, 2, 1, 2 / 3),
            ("Fruit", "Citrus", 1, 1, 1, 1 / 3),
            ("Fruit", "Pome", 3, 2, 1, 2 / 3),
        ],
    )


def test_mines_rules_from_arbitrary_array_column(spark):
    transactions = [[1, 2, 2], [1, 2, 3], [1, None], [], None]
    df = spark.createDataFrame(
        [(page_ids, 0) for page_ids in transactions], "`page.ids` array<int>, items int"
    )
    rules_df = rules_from_lists(
        df, "page.ids", Thresholds(support=0.25, confidence=0.6)
    )
    assert_rows_equal(
        rules_df, [(1, 3, [2], [2]), (2, 2, [1], [2]), (3, 1, [1, 2], [1, 1])]
    )


def test_order_lines_support_custom_table_and_column_names(spark, tmp_path):
    tables = {
        "sales": ([(1, 7)], ["sale", "buyer"]),
        "rows": ([(1, "a")], ["of_sale", "sku"]),
        "goods": ([("a", "X", "Y"), ("b", "X", "Y")], ["code", "aisle", "rack"]),
    }
    for table_name, rows_and_schema in tables.items():
        spark.createDataFrame(*rows_and_schema).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    column_mapping = OrderColumnMapping(
        "sale", "buyer", "of_sale", "sku", "code", "aisle", "rack"
    )
    recommendations_df = recommendations.recommend_from_order_lines(
        spark, str(tmp_path), columns=column_mapping, tables=tuple(tables)
    )
    assert_rows_equal(recommendations_df, [(7, 1, "b", 1.0)])
