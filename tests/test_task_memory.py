"""A task's Python memory usage scales with batch size rather than partition size."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx, size

from basketweave.kernels import batches as batch_kernels
from basketweave.operators import cooccurrence
from basketweave.operators.audiences import find_audiences
from basketweave.operators.catalog import Catalog
from basketweave.operators.history import History
from basketweave.operators.purchases import build_basket_contents
from basketweave.operators.recommender import Recommender
from basketweave.operators.serving import StoreRanges
from basketweave.runtime.staging import materialize
from basketweave.settings import AffinityWeights
from tests.compare import assert_rows_equal
from tests.shops import utc_datetime, write_dataset
from tests.test_pair_memory import sum_pair_frequencies, make_single_partition_itemsets

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def most_megabytes(spark, monkeypatch):
    """Return an accumulator tracking peak Python and NumPy memory (MB) in any `mapInArrow` task."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero, addInPlace = staticmethod(lambda _: 0.0), staticmethod(max)

    df_class = type(spark.range(1))
    peak_mb = spark.sparkContext.accumulator(0.0, MaxAccumulatorParam())
    original_map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def run_with_tracing(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                # Exclude memory still allocated at the end, such as lazily imported modules.
                retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
                peak_mb.add((peak_bytes - retained_bytes) / 1e6)
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, run_with_tracing, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    return peak_mb


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> str:
    """Write a large synthetic dataset of random baskets and return its path."""
    rng = random.Random(7)
    products = [f"product {n}" for n in range(150)]
    return write_dataset(
        tmp_path_factory.mktemp("busy-shop"),
        baskets=[
            (
                n,
                n // 12,
                1,
                utc_datetime(1 + n % 12),
                utc_datetime(1 + n % 12),
                rng.sample(products, 12),
            )
            for n in range(36_000)
        ],
        product_categories=[
            (name, [f"class {n % 4}", name]) for n, name in enumerate(products)
        ],
        cardholders=[(customer_id, 1, False) for customer_id in range(3000)],
    )


def test_high_cardinality_pairs_are_sorted_in_single_buffer(spark, most_megabytes):
    itemsets_df = make_single_partition_itemsets(spark, 100_000, 20, 5000)
    products = materialize(spark.range(5000))
    assert (
        sum_pair_frequencies(cooccurrence.count_pairs_among(itemsets_df, products))
        == 100_000 * 190
    )
    assert 0 < most_megabytes.value < 40


@pytest.mark.parametrize("by", [[], ["store_id"]])
def test_category_pair_counts_accumulate_across_batches(spark, configure, by):
    configure(ROWS_PER_BATCH, 7)
    catalog_exprs = [
        "string(id) AS product",
        "string(id DIV 3) AS class",
        "string(id) AS subclass",
    ]
    catalog = Catalog.from_products(
        spark.range(9, numPartitions=1).selectExpr(*catalog_exprs)
    )
    rng = random.Random(7)
    baskets = [(n // 5 % 4 or None, rng.sample(range(9), n % 6)) for n in range(60)]
    contents_df = spark.createDataFrame(
        baskets, "store_id bigint, listings array<bigint>"
    )
    expected = Counter(
        (*[store_id] * len(by), level, *pair)
        for store_id, listings in baskets
        for level, category_size in [("class", 3), ("subclass", 1)]
        for categories in [
            sorted({str(listing // category_size) for listing in listings})
        ]
        for pair in [*combinations([*categories, None], 2), (None, None)]
    )
    counts_df = cooccurrence.count_category_pairs(contents_df, catalog, by=by)
    assert_rows_equal(counts_df, [(*key, freq) for key, freq in expected.items()])


def test_count_pairs_handles_new_items_and_groups_in_later_batches(spark, configure):
    configure(ROWS_PER_BATCH, 3)
    itemsets = [
        (n // 7 or None, [f"item {20 - n // 2 + k}" for k in range(n % 4)])
        for n in range(40)
    ]
    expected = Counter(
        (copies, *pair)
        for copies, items in itemsets
        for pair in [*combinations([*sorted(items), None], 2), (None, None)]
    )
    itemsets_df = spark.createDataFrame(itemsets, "copies bigint, items array<string>")
    counts_df = cooccurrence.count_pairs(itemsets_df, ["copies"])
    assert_rows_equal(counts_df, [(*key, freq) for key, freq in expected.items()])


def make_numbered_catalog(spark, num_products: int, num_subclasses: int) -> Catalog:
    """Build a catalog of products 0000, 0001, ... assigned round-robin to subclasses.

    Each class contains two subclasses.
    """
    return Catalog.from_products(
        spark.range(num_products, numPartitions=1).selectExpr(
            "lpad(id, 4, '0') AS product",
            f"string(id % {num_subclasses} DIV 2) AS class",
            f"string(id % {num_subclasses}) AS subclass",
        )
    )


def make_recommender_with_one_buyer_per_product(
    spark, num_products: int, num_subclasses: int
) -> Recommender:
    """Fit a recommender where each customer has bought only the product matching their ID."""
    baskets_df = spark.range(num_products).selectExpr(
        "id AS basket_id", "id AS customer_id", "array(lpad(id, 4, '0')) AS groceries"
    )
    return Recommender.fit(
        baskets_df, make_numbered_catalog(spark, num_products, num_subclasses)
    )


def test_variable_width_slices_cover_all_rows_and_isolate_oversized_row():
    slices = batch_kernels.variable_width_slices(
        np.array([4, 6, 0, 1, 25, 3, 3]), cells=10
    )
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 5), slice(5, 7)]
    assert not list(batch_kernels.variable_width_slices(np.array([], np.int64)))


def test_store_exclusions_are_not_duplicated_per_customer(
    spark, configure, most_megabytes
):
    configure("spark.sql.shuffle.partitions", 1)
    store_expr = "CASE id WHEN 2998 THEN NULL WHEN 2999 THEN 2 ELSE 1 END AS store_id"
    stores = StoreRanges(
        spark.range(3000).selectExpr("id AS customer_id", store_expr),
        spark.range(2000).selectExpr("1L AS store_id", "lpad(id, 4, '0') AS product"),
    )
    recommendations_df = make_recommender_with_one_buyer_per_product(
        spark, 3000, 20
    ).recommend(stores=stores)
    assert_rows_equal(
        recommendations_df.groupBy("store_id").agg(count("*"), F.min("product")),
        [(1, 29_980, "2000"), (2, 10, "0000"), (None, 10, "0000")],
    )
    assert 0 < most_megabytes.value < 32


def make_dense_history(spark, catalog: Catalog) -> History:
    """Build a single-partition purchase history for 2,000 customers and 2,000 listings.

    Each customer has bought every other listing.
    """
    packed_df = spark.range(2000, numPartitions=1).selectExpr(
        "id AS customer_id",
        "sequence(id % 2, 1999L, 2L) AS listings",
        "array_repeat(1D, 1000) AS amounts",
        "1000D AS total",
    )
    return History(packed_df, catalog)


def test_recommend_uses_bounded_memory_for_long_histories(spark, most_megabytes):
    model = make_recommender_with_one_buyer_per_product(spark, 2000, 20).model
    recommendations_df = Recommender(
        model, make_dense_history(spark, model.catalog)
    ).recommend()
    assert_rows_equal(
        recommendations_df.groupBy(expr("customer_id % 2"), "rank", "product").count(),
        [
            (parity, n + 1, f"{n + 20 * (1 - parity):04d}", 1000)
            for parity in (0, 1)
            for n in range(10)
        ],
    )
    assert 0 < most_megabytes.value < 48


def test_find_audiences_does_not_duplicate_vectors_for_large_taxonomy(
    spark, most_megabytes
):
    recommender = make_recommender_with_one_buyer_per_product(
        spark, 2500, 2500
    ).for_customers(spark.range(4).toDF("customer_id"))
    assert_rows_equal(
        find_audiences(recommender).select("product", "customer_id"),
        [("0000", 1), ("0001", 0), ("0002", 3), ("0003", 2)],
    )
    assert 0 < most_megabytes.value < 80


def test_large_baskets_are_matched_and_deduplicated_in_bounded_memory(
    spark, most_megabytes
):
    baskets_df = spark.range(6000, numPartitions=1).selectExpr(
        "id % 5000 AS basket_id",
        "transform(sequence(0, 399), n -> lpad(n % 350, 4, '0')) AS groceries",
    )
    contents_df = build_basket_contents(
        baskets_df, make_numbered_catalog(spark, 300, 20)
    )
    assert_rows_equal(contents_df.groupBy(size("listings")).count(), [(300, 5000)])
    assert 0 < most_megabytes.value < 48


@pytest.mark.parametrize("by", [[], ["store_id"]])
def test_count_category_pairs_uses_bounded_memory_for_large_baskets(
    spark, most_megabytes, by
):
    contents_df = spark.range(8000, numPartitions=1).selectExpr(
        "id % 3 AS store_id", "sequence(0L, 499L) AS listings"
    )
    counts_df = cooccurrence.count_category_pairs(
        contents_df, make_numbered_catalog(spark, 500, 20), by=by
    )
    assert sum_pair_frequencies(counts_df) == 8000 * (190 + 45)
    assert 0 < most_megabytes.value < 56


def test_similarity_scoring_uses_bounded_memory_for_long_histories(
    spark, most_megabytes
):
    model = make_recommender_with_one_buyer_per_product(spark, 2000, 20).model
    scores_df = Recommender(
        model, make_dense_history(spark, model.catalog)
    ).similarities()
    subclass_weight = model.weights.same_subclass
    class_weight = model.weights.same_class
    assert_rows_equal(
        scores_df.groupBy("shelf").agg(
            count("*"), percentile_approx("similarity", 0.5)
        ),
        [
            (
                shelf,
                2000,
                (subclass_weight + class_weight)
                / (20 * (subclass_weight**2 + class_weight**2)) ** 0.5,
            )
            for shelf in range(20)
        ],
    )
    assert 0 < most_megabytes.value < 48


def test_recommend_each_uses_bounded_memory_for_large_taxonomy(spark, most_megabytes):
    recommender = make_recommender_with_one_buyer_per_product(
        spark, 1200, 1200
    ).for_customers(spark.range(4).toDF("customer_id"))
    class_weights = [step / 12 for step in range(1, 12)]
    recommendations_df = recommender.recommend_each(
        [AffinityWeights(1.0, weight, 0.0, 0.0) for weight in class_weights]
    )
    assert_rows_equal(
        recommendations_df.where("rank = 1").select(
            "weighting", "customer_id", "product", "similarity"
        ),
        [
            (
                index,
                customer_id,
                f"{customer_id ^ 1:04d}",
                weight / (1 + weight**2) ** 0.5,
            )
            for index, weight in enumerate(class_weights)
            for customer_id in range(4)
        ],
    )
    assert 0 < most_megabytes.value < 48


def test_product_lookup_uses_bounded_memory_for_large_baskets(spark, most_megabytes):
    itemsets_df = spark.range(10_000, numPartitions=1).selectExpr(
        "sequence(0L, 255L) AS items"
    )
    counts_df = cooccurrence.count_pairs_among(
        itemsets_df, materialize(spark.range(10))
    )
    assert_rows_equal(
        counts_df, [(*pair, 10_000) for pair in combinations(range(10), 2)]
    )
    assert 0 < most_megabytes.value < 32
