"""Latent factor recommendations, trained on purchase history only.

The model is implicit alternating least squares (Hu, Koren and Volinsky, 2008), which solves for
customer and product factors in turn. Each task pre-aggregates its share of the normal equations and
only the partial sums are shuffled, so a best seller can be spread over as many tasks as it needs.

If the product factors can be broadcast, the ratings are not shuffled, regardless of the number of
customers. For larger catalogs, the ratings on both sides are split into parts of bounded size and
joined to the factors. Both strategies produce the same model.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, collect_list, count, desc, expr, transform

from basketweave.functions.arrays import hashed_vector
from basketweave.kernels.batches import (
    vectors_to_matrix,
    flatten_lists,
    from_rows,
    encode_members,
    list_row_indices,
    row_slices,
)
from basketweave.kernels.ranking import top_unpurchased_items
from basketweave.learning.algebra import cross_products
from basketweave.operators.history import History
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.ordering import top_k
from basketweave.runtime.parallel import run_concurrently
from basketweave.runtime.staging import (
    NUMBER_BYTES,
    Measured,
    get_broadcast_limit,
    checkpointed,
    materialize,
    broadcast_value,
    written,
)

# Low rank and strong per-rating regularization: most customers buy only a few dozen products.
RANK = 16
CONFIDENCE = 10.0
PENALTY = 0.5
SWEEPS = 5

RATINGS_PER_PART = 100_000
CUSTOMERS_PER_BLOCK = 200_000
PRODUCTS_PER_BLOCK = 100_000
MIN_BLOCKS = 8
SOLVE_BATCH_SIZE = 4096

TERM_FIELDS = "id bigint, terms array<double>"
PICK_FIELDS = "customer_id bigint, listing bigint, score double"


def _repartition_and_sort(ratings: DataFrame) -> DataFrame:
    return ratings.repartition("id", "part").sortWithinPartitions("id", "other")


def _partition_ratings(ratings: DataFrame) -> DataFrame:
    """Salt (id, other, confidence) with a `part` column, partition by (id, part) and checkpoint."""
    part_counts = ratings.groupBy("id").agg(
        ceil(count("*") / RATINGS_PER_PART).alias("parts")
    )
    joined = skew_safe_join(
        ratings,
        materialize(part_counts.where("parts > 1")),
        ["id"],
        "left",
        is_stored=True,
    )
    salt = expr("pmod(xxhash64(other), coalesce(parts, 1))")
    return checkpointed(
        _repartition_and_sort(joined.withColumn("part", salt).drop("parts"))
    )


def _compute_equation_terms(
    ids: np.ndarray,
    factor_indices: np.ndarray,
    confidence: np.ndarray,
    fixed_factors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield normal equation terms per run of equal ids: the matrix stacked on the right-hand side.

    `factor_indices` maps each rating to its row in `fixed_factors`. Runs of equal length are
    multiplied together in chunks.
    """
    offsets = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1], [True]]))
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        starts = offsets[:-1][lengths == length]
        penalty = PENALTY * length * np.eye(RANK + 1, RANK)
        for chunk in row_slices(len(starts), (length + RANK) * RANK):
            positions = starts[chunk, None] + np.arange(length)
            vectors = fixed_factors[factor_indices[positions]]
            weights = confidence[positions][:, :, None]
            weighted = np.concatenate([weights * vectors, weights + 1], axis=2)
            yield ids[starts[chunk]], weighted.mT @ vectors + penalty


def _terms_to_batch(ids: np.ndarray | pa.Array, terms: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": ids, "terms": from_rows(terms.reshape(len(terms), -1))}
    )


def _solve_normal_equations(
    terms: np.ndarray, gramian: np.ndarray | float
) -> np.ndarray:
    return np.linalg.solve(terms[:, :-1] + gramian, terms[:, -1, :, None])[:, :, 0]


def _partial_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["id"].to_numpy()
        confidence = batch["confidence"].to_numpy()
        chunks = _compute_equation_terms(
            ids,
            np.arange(len(ids)),
            confidence,
            vectors_to_matrix(batch["vector"], RANK),
        )
        yield pa.concat_batches([_terms_to_batch(*chunk) for chunk in chunks])


def _sum_and_solve(
    partial_terms: DataFrame, gramian: np.ndarray | float = 0.0
) -> Measured:
    """Sum partial (id, terms) rows by id, add `gramian` to each matrix and solve for (id, vector)."""

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["id"].to_pylist(),
                vectors_to_matrix(batch["terms"], (RANK + 1) * RANK),
            )
        )
        sums = (
            (key, sum(terms for _, terms in group))
            for key, group in groupby(rows, itemgetter(0))
        )
        for chunk in batched(sums, SOLVE_BATCH_SIZE):
            ids, terms = zip(*chunk)
            vectors = _solve_normal_equations(
                np.reshape(terms, (-1, RANK + 1, RANK)), gramian
            )
            yield pa.record_batch({"id": ids, "vector": from_rows(vectors)})

    sorted_terms = partial_terms.repartition("id").sortWithinPartitions("id")
    return materialize(
        sorted_terms.mapInArrow(solve_partition, "id bigint, vector array<double>"),
        written,
    )


def _solve_factors(ratings: DataFrame, fixed_factors: Measured) -> Measured:
    """Solve for one side's (id, vector) factors while holding the other side's fixed."""
    gramian = cross_products(fixed_factors.frame, "vector", "vector", RANK)
    joined = skew_safe_join(
        ratings,
        fixed_factors.select("id AS other", "vector"),
        ["other"],
        is_stored=True,
    )
    joined = joined if fixed_factors.is_small else _repartition_and_sort(joined)
    return _sum_and_solve(joined.mapInArrow(_partial_equations, TERM_FIELDS), gramian)


def _recommend_per_block(
    ratings: DataFrame, customers: Measured, products: Measured, length: int
) -> DataFrame:
    """Return (customer_id, listing, score): top unpurchased items per customer and product block."""
    row_blocks = max(MIN_BLOCKS, math.ceil(customers.rows / CUSTOMERS_PER_BLOCK))
    col_blocks = max(1, math.ceil(products.rows / PRODUCTS_PER_BLOCK))

    def hash_to_block(name: str, num_blocks: int, key: str = "id") -> str:
        return f"int(pmod(xxhash64({key}), {num_blocks})) AS {name}"

    def explode_blocks(name: str, num_blocks: int) -> str:
        return f"explode(sequence(0, {num_blocks - 1})) AS {name}"

    def score_tile(customer_block: pa.Table, product_block: pa.Table) -> pa.Table:
        customer_block = customer_block.combine_chunks()
        product_block = product_block.sort_by("id").combine_chunks()
        if not (customer_block.num_rows and product_block.num_rows):
            return pa.schema(
                {"customer_id": "i8", "listing": "i8", "score": "f8"}
            ).empty_table()
        items = product_block["id"].chunk(0)
        matrix = vectors_to_matrix(product_block["vector"].chunk(0), RANK)
        customer_columns = customer_block["vector"].chunk(0), customer_block[
            "bought"
        ].chunk(0)
        top_items = top_unpurchased_items(*customer_columns, items, matrix, length)
        columns = [
            customer_block["id"].take(list_row_indices(top_items)),
            *top_items.flatten().flatten(),
        ]
        return pa.table(columns, names=["customer_id", "listing", "score"])

    masks = ratings.selectExpr(
        "id", "other", hash_to_block("column", col_blocks, "other")
    )
    masks = masks.groupBy("id", "column").agg(collect_list("other").alias("bought"))
    customer_factors = customers.frame.selectExpr(
        "*", hash_to_block("row", row_blocks), explode_blocks("column", col_blocks)
    )
    customer_factors = customer_factors.join(masks, ["id", "column"], "left")
    product_factors = products.frame.selectExpr(
        "*", explode_blocks("row", row_blocks), hash_to_block("column", col_blocks)
    )
    tile = expr(f"row * {col_blocks} + column")
    left, right = (
        side.withColumn("tile", tile)
        .repartition(row_blocks * col_blocks, "tile")
        .groupBy("tile")
        for side in (customer_factors, product_factors)
    )
    return left.cogroup(right).applyInArrow(score_tile, PICK_FIELDS)


def _recommend_by_join(history: History, start: Column, length: int) -> DataFrame:
    """Train by joining factors to ratings, then score customer blocks against product blocks."""
    confidence = f"{CONFIDENCE}D * log1p(amount) AS confidence"
    by_customer, by_product = run_concurrently(
        history.packed.sparkSession,
        lambda: _partition_ratings(
            history.rows.selectExpr("customer_id id", "listing other", confidence)
        ),
        lambda: _partition_ratings(
            history.rows.selectExpr("listing id", "customer_id other", confidence)
        ),
    )
    customer_factors = materialize(
        history.customers.select("customer_id", start).toDF("id", "vector")
    )
    for _ in range(SWEEPS):
        product_factors = _solve_factors(by_product, customer_factors)
        customer_factors = _solve_factors(by_customer, product_factors)
    return _recommend_per_block(by_customer, customer_factors, product_factors, length)


def _unpack_ratings(
    customers: pa.RecordBatch, items: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the row index, index into `items` and confidence of each rating in a packed batch."""
    confidence = CONFIDENCE * np.log1p(flatten_lists(customers["amounts"]))
    return *encode_members(customers["listings"], items), confidence


def _solve_customer_factors(
    ratings: tuple[np.ndarray, ...], num_customers: int, product_factors: np.ndarray
) -> np.ndarray:
    """Solve for the customer factors while holding `product_factors` fixed."""
    customer_factors = np.zeros((num_customers, RANK))
    gramian = product_factors.T @ product_factors
    for rows, terms in _compute_equation_terms(*ratings, product_factors):
        customer_factors[rows] = _solve_normal_equations(terms, gramian)
    return customer_factors


def _product_equations(
    get_products: Callable[[], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's contribution to the normal equations of every product, purchased or not.

    Until product factors exist, the `vector` column supplies the initial customer factors.
    """
    items, product_factors = get_products()
    sums = np.zeros((len(items), RANK + 1, RANK))
    gramian = np.zeros((RANK, RANK))
    for batch in batches:
        rows, item_indices, confidence = ratings = _unpack_ratings(batch, items)
        if product_factors is None:
            customer_factors = vectors_to_matrix(batch["vector"], RANK)
        else:
            customer_factors = _solve_customer_factors(
                ratings, len(batch), product_factors
            )
        gramian += customer_factors.T @ customer_factors
        order = np.argsort(item_indices)
        for indices, terms in _compute_equation_terms(
            item_indices[order], rows[order], confidence[order], customer_factors
        ):
            sums[indices] += terms
    if gramian.any():
        sums[:, :-1] += gramian
        for chunk in row_slices(len(items), (RANK + 1) * RANK):
            yield _terms_to_batch(items[chunk], sums[chunk])


def _recommend_map_side(history: History, start: Column, length: int) -> DataFrame:
    """Solve and score customers map-side. Each iteration shuffles one row per task and product."""
    spark = history.packed.sparkSession
    packed = history.packed
    sold_listings = materialize(history.rows.select("listing").distinct())
    items = sold_listings.fetch()["listing"].combine_chunks().sort()
    get_products = broadcast_value(spark, (items, None))
    customers = packed.select("listings", "amounts", start.alias("vector"))
    for _ in range(SWEEPS):
        partial_terms = customers.mapInArrow(
            partial(_product_equations, get_products), TERM_FIELDS
        )
        vectors = (
            _sum_and_solve(partial_terms)
            .fetch()
            .sort_by("id")["vector"]
            .combine_chunks()
        )
        get_products = broadcast_value(spark, (items, vectors_to_matrix(vectors, RANK)))
        customers = customers.drop("vector")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, product_factors = get_products()
        for batch in batches:
            customer_factors = from_rows(
                _solve_customer_factors(
                    _unpack_ratings(batch, items), len(batch), product_factors
                )
            )
            top_items = top_unpurchased_items(
                customer_factors, batch["listings"], items, product_factors, length
            )
            columns = [
                batch["customer_id"].take(list_row_indices(top_items)),
                *top_items.flatten().flatten(),
            ]
            yield pa.record_batch(columns, names=["customer_id", "listing", "score"])

    scoring_input = packed.selectExpr(
        "bigint(customer_id) AS customer_id", "listings", "amounts"
    )
    return scoring_input.mapInArrow(score_partition, PICK_FIELDS)


def recommend_by_factors(
    history: History, length: int = 10, seed: int = 42
) -> DataFrame:
    """Return (customer_id, rank, product, score) for the top-scoring unpurchased products.

    Purchased products are masked during scoring, so they never take up slots in a list, however
    many the customer has bought.
    """
    initial_vector = transform(
        hashed_vector("customer_id", RANK, seed), lambda x: x * (3 / RANK) ** 0.5
    )
    max_broadcast_rows = get_broadcast_limit(history.packed.sparkSession) // (
        (RANK + 2) * NUMBER_BYTES
    )
    can_broadcast = history.catalog.listings.rows <= min(
        max_broadcast_rows, PRODUCTS_PER_BLOCK
    )
    recommend = (
        _recommend_map_side
        if can_broadcast and not history.has_split_customers
        else _recommend_by_join
    )
    candidates = history.catalog.describe(
        recommend(history, initial_vector, length), "product"
    )
    recommendations = top_k(
        candidates, ["customer_id"], [desc("score"), "product"], length
    )
    return recommendations.select("customer_id", "rank", "product", "score")
