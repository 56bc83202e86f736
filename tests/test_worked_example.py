"""Check each pipeline step against hand-verified results for eight baskets and ten products."""

import pytest

from basketweave import (
    AffinityWeights,
    Catalog,
    ListLimits,
    Model,
    Recommender,
    Thresholds,
)
from basketweave.operators.affinity import dense_product_vectors
from basketweave.operators.purchases import (
    build_basket_contents,
    build_categorized_baskets,
    extract_purchases,
)
from basketweave.operators.rules import group_rules
from basketweave.operators.vectors import Spending, vocabulary
from basketweave.sources.text import parse_category_lines, parse_groceries
from tests.compare import assert_rows_equal, collect_sorted_rows

CATEGORY_LINES = [
    "apple, Fruit/Pome",
    "pear, Fruit/Pome",
    "lemon, Fruit/Citrus",
    "berry, Fruit/Berries",
    "mango, Fruit/Tropical",
    "milk, Dairy/Milk",
    "cheddar, Dairy/Cheese/Hard",
    "brie, Dairy/Cheese/Soft",
    "bread, Bakery/Bread",
    "soap, Home/Soap",
    "magazine, ?",
    "flowers, Flowers",
]
BASKET_LINES = [
    (0, 1, "apple, milk, bread"),
    (1, 1, "apple, apple , cheddar"),
    (2, 2, "milk,bread"),
    (3, 2, "lemon, milk, bread,,"),
    (4, 3, "apple,lemon"),
    (5, 3, "magazine"),
    (6, 4, "flowers"),
    (7, 5, "berry,brie,milk"),
]
EXPECTED_RECOMMENDATIONS = {
    1: {"pear": 0.838818, "mango": 0.664677, "brie": 0.61584, "soap": None},
    2: {"mango": 0.510799, "brie": 0.343937, "apple": 0.305261, "soap": None},
    3: {
        "mango": 0.724657,
        "pear": 0.622532,
        "bread": 0.528095,
        "milk": 0.454017,
        "brie": 0.224707,
        "soap": None,
    },
    5: {
        "cheddar": 0.937562,
        "mango": 0.624916,
        "apple": 0.608268,
        "bread": 0.347026,
        "soap": None,
    },
}


@pytest.fixture(scope="module")
def catalog(spark):
    lines_df = spark.createDataFrame(zip(CATEGORY_LINES), "line_text string")
    return Catalog.from_lines(parse_category_lines(lines_df).where("status = 'kept'"))


@pytest.fixture(scope="module")
def baskets(spark):
    lines_df = spark.createDataFrame(
        BASKET_LINES, "basket_id long, customer_id int, line string"
    )
    return lines_df.withColumn("groceries", parse_groceries(lines_df.line)).drop("line")


@pytest.fixture(scope="module")
def recommender(baskets, catalog):
    return Recommender.fit(baskets, catalog)


def test_baskets_without_known_products_are_dropped(baskets, catalog):
    categorized_df = build_categorized_baskets(baskets, catalog)
    assert_rows_equal(
        categorized_df.select("basket_id", "subclass_groceries", "class_groceries"),
        [
            (0, ["Pome", "Bread", "Milk"], ["Fruit", "Bakery", "Dairy"]),
            (1, ["Pome", "Cheese"], ["Fruit", "Dairy"]),
            (2, ["Bread", "Milk"], ["Bakery", "Dairy"]),
            (3, ["Bread", "Citrus", "Milk"], ["Bakery", "Fruit", "Dairy"]),
            (4, ["Pome", "Citrus"], ["Fruit", "Fruit"]),
            (7, ["Berries", "Cheese", "Milk"], ["Fruit", "Dairy", "Dairy"]),
        ],
    )


def test_rule_confidence_threshold_is_inclusive(recommender):
    assert_rows_equal(
        recommender.model.associations.rules_among("class").select(
            "lhs", "rhs", "confidence"
        ),
        [
            ("Bakery", "Dairy", 1.0),
            ("Bakery", "Fruit", 2 / 3),
            ("Dairy", "Bakery", 0.6),
            ("Dairy", "Fruit", 0.8),
            ("Fruit", "Bakery", 0.4),
            ("Fruit", "Dairy", 0.8),
        ],
    )


def test_subclass_rules_are_grouped_by_antecedent(recommender):
    assert_rows_equal(
        group_rules(recommender.model.associations.rules_among("subclass")),
        [
            ("Berries", ["Cheese", "Milk"]),
            ("Bread", ["Milk"]),
            ("Cheese", ["Berries", "Milk", "Pome"]),
            ("Citrus", ["Bread", "Milk", "Pome"]),
            ("Milk", ["Bread"]),
        ],
    )


def test_customer_vector_is_spending_share_divided_by_mean_share(baskets, catalog):
    vectors_df = Spending.from_purchases(
        extract_purchases(baskets, catalog, ["customer_id"])
    ).relative()
    assert_rows_equal(
        vectors_df.where("customer_id = 1").select("subclass", "weight"),
        [("Milk", 6 / 7), ("Bread", 4 / 3), ("Pome", 16 / 9), ("Cheese", 1.5)],
    )


def test_product_vectors_use_vocabulary_order(baskets, catalog, recommender):
    vocab = vocabulary(build_basket_contents(baskets, catalog), catalog)
    subclass_order = [
        name for _, name in collect_sorted_rows(vocab.frame.select("idx", "subclass"))
    ]
    assert subclass_order == ["Milk", "Bread", "Pome", "Cheese", "Citrus", "Berries"]
    assert_rows_equal(
        dense_product_vectors(catalog, recommender.model.links, vocab).select(
            "product", "vector"
        ),
        [
            ("apple", [0.25, 0.25, 1, 1, 0.5, 0.5]),
            ("pear", [0.25, 0.25, 1, 1, 0.5, 0.5]),
            ("lemon", [0.25, 0.25, 0.5, 0.25, 1, 0.5]),
            ("berry", [0.25, 0.25, 0.5, 1, 0.5, 1]),
            ("mango", [0.25, 0.25, 0.5, 0.25, 0.5, 0.5]),
            ("milk", [1, 1, 0.25, 0.5, 1, 1]),
            ("cheddar", [0.5, 0.25, 0.25, 1, 0.25, 1]),
            ("brie", [0.5, 0.25, 0.25, 1, 0.25, 1]),
            ("bread", [1, 1, 0.25, 0.25, 1, 0.25]),
            ("soap", [0, 0, 0, 0, 0, 0]),
        ],
    )


def test_recommendations_match_expected_ranking_and_scores(recommender):
    recommendations = dict(collect_sorted_rows(recommender.recommend_nested()))
    assert recommendations.keys() == EXPECTED_RECOMMENDATIONS.keys()
    for customer_id, expected in EXPECTED_RECOMMENDATIONS.items():
        assert [product for product, _ in recommendations[customer_id]] == list(
            expected
        )
        assert dict(recommendations[customer_id]) == pytest.approx(expected, abs=1e-6)


def test_recommend_respects_custom_list_limits(recommender):
    recommendations_df = recommender.recommend(ListLimits(length=2, per_class=1)).where(
        "customer_id = 3"
    )
    assert_rows_equal(
        recommendations_df.select("rank", "product"), [(1, "mango"), (2, "bread")]
    )


def test_load_returns_latest_complete_model(spark, recommender, tmp_path):
    with pytest.raises(FileNotFoundError):
        Model.load(spark, str(tmp_path))
    recommender.model.save(str(tmp_path))
    (tmp_path / "000002-unfinished" / "settings").mkdir(parents=True)
    loaded = Recommender(Model.load(spark, str(tmp_path)), recommender.history)
    assert_rows_equal(loaded.recommend(), collect_sorted_rows(recommender.recommend()))


@pytest.mark.parametrize(
    "settings, values",
    [
        (Thresholds, {"support": 0}),
        (Thresholds, {"confidence": 1.5}),
        (AffinityWeights, {"class_rule": -1}),
        (ListLimits, {"length": 0}),
    ],
)
def test_invalid_settings_raise_value_error(settings, values):
    with pytest.raises(ValueError):
        settings(**values)
