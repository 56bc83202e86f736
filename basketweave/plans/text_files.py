"""Jobs whose only inputs are basket and category text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from basketweave.operators.catalog import Catalog
from basketweave.operators.recommender import Recommender
from basketweave.runtime.parallel import run_concurrently
from basketweave.settings import ListLimits, ModelSettings
from basketweave.sources.tables import read_table
from basketweave.sources.text import (
    assign_basket_ids,
    parse_category_lines,
    read_baskets,
    read_categories,
    stream_baskets,
    with_customer_ids,
)
from basketweave.streaming.counts import VocabularyStream


def _read_catalog(spark: SparkSession, category_path: str) -> Catalog:
    """Read the catalog of known products from a category file."""
    return Catalog.from_lines(read_categories(spark, category_path).categories)


def recommend_from_files(
    spark: SparkSession,
    basket_path: str,
    category_path: str,
    customers: int = 1000,
    seed: int = 42,
    settings: ModelSettings = ModelSettings(),
    limits: ListLimits = ListLimits(),
    nested: bool = False,
) -> DataFrame:
    """Run the full pipeline from the two text inputs to (customer_id, rank, product, similarity).

    Basket files have no customer IDs, so baskets are hashed with `seed` into `customers` buckets.
    If `nested` is set, return one row per customer with their ranked recommendations instead.
    """
    baskets, catalog = run_concurrently(
        spark,
        lambda: read_baskets(spark, basket_path),
        lambda: _read_catalog(spark, category_path),
    )
    recommender = Recommender.fit(
        with_customer_ids(baskets, customers, seed), catalog, settings
    )
    if nested:
        return recommender.recommend_nested(limits)
    return recommender.recommend(limits).select(
        "customer_id", "rank", "product", "similarity"
    )


def update_vocabulary_from_files(
    spark: SparkSession, inbox: str, category_path: str, folder: str
) -> DataFrame:
    """Incrementally update the subclass counts in `folder` from new basket files in `inbox`."""
    job = VocabularyStream(spark, folder, _read_catalog(spark, category_path))
    return job.catch_up(stream_baskets(spark, inbox))


def assign_customers(
    spark: SparkSession, data_dir: str, customers: int = 1000, seed: int = 42
) -> DataFrame:
    """Assign the anonymous baskets in basket_lines to customers uniformly and deterministically.

    Returns (basket_id, customer_id), as `recommend_from_files` would assign them.
    """
    lines = read_table(spark, data_dir, "basket_lines").drop("line_text")
    return with_customer_ids(assign_basket_ids(lines), customers, seed).select(
        "basket_id", "customer_id"
    )


def taxonomy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality violations in the category lines as (problem, subject, n).

    'malformed' and 'uncategorized' count dropped lines. Among valid lines, 'repeated_product'
    counts a product's lines, 'conflicting_product' counts its distinct (class, subclass) pairs,
    and 'split_subclass' counts a subclass's parent classes.
    """
    lines = parse_category_lines(read_table(spark, data_dir, "category_lines"))
    candidate_violations = lines.selectExpr(
        "status",
        """stack(5,
            'malformed', 'malformed', line_text, NULL,
            'uncategorized', 'uncategorized', product, NULL,
            'kept', 'repeated_product', product, NULL,
            'kept', 'conflicting_product', product, array(class, subclass),
            'kept', 'split_subclass', subclass, array(class)
        ) AS (applies_to, problem, subject, variant)""",
    ).where("status = applies_to")
    return (
        candidate_violations.groupBy("problem", "subject")
        .agg((count_if(col("variant").isNull()) + count_distinct("variant")).alias("n"))
        .where("n > 1 OR problem IN ('malformed', 'uncategorized')")
    )
