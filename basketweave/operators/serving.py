"""Generate recommendations from a model and history with equivalent broadcast and join paths."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit, monotonically_increasing_id

from basketweave.functions.scores import descending_score_key
from basketweave.kernels.batches import CELL_BUDGET, row_slices, variable_width_slices
from basketweave.kernels.cosine import ModelMatrix, cosine_similarities
from basketweave.kernels.lists import PICK_FIELDS, Assortment, select_recommendations
from basketweave.operators.candidates import first_unbought_listings
from basketweave.operators.catalog import SHELF, Catalog
from basketweave.operators.history import History
from basketweave.operators.joins import skew_safe_join
from basketweave.operators.lists import select_diverse_candidates
from basketweave.operators.model import Model
from basketweave.operators.ordering import with_row_index
from basketweave.operators.similarity import (
    CustomerBatches,
    map_customer_batches,
    compute_shelf_similarities,
)
from basketweave.runtime.staging import (
    Measured,
    checkpointed,
    materialize,
    broadcast_value,
)
from basketweave.settings import AffinityWeights, ListLimits


@dataclass(frozen=True)
class StoreRanges:
    """Customers' home stores, as (customer_id, store_id), and each store's unavailable products."""

    home_stores: DataFrame
    gaps: DataFrame

    def missing_listings(self, catalog: Catalog) -> DataFrame:
        """Map `gaps` from (store_id, product) to (store_id, listing), dropping unknown products."""
        return skew_safe_join(self.gaps, catalog.numbers, ["product"]).select(
            "store_id", "listing"
        )


@dataclass(frozen=True)
class RecommendationRequest:
    """A request for one list per customer and weighting, optionally limited by store assortment."""

    weightings: Sequence[AffinityWeights]
    limits: ListLimits
    stores: StoreRanges | None

    @property
    def owner(self) -> list[str]:
        """The key columns that identify a list's recipient."""
        return ["customer_id"] if self.stores is None else ["customer_id", "store_id"]

    @property
    def columns(self) -> list[str]:
        """The output column names."""
        return [*self.owner, "weighting", "rank", "product", *SHELF, "similarity"]


def generate_recommendations(
    model: Model, history: History, request: RecommendationRequest
) -> DataFrame:
    """Generate recommendations map-side where data sizes allow, and fall back to joins."""
    if (
        model.matrix is None
        or not (candidates := _get_candidate_listings(history, request)).is_small
    ):
        return _recommend_by_join(model, history, request)
    unsplit, split = history.whole_and_split()
    recommendations = _recommend_by_broadcast(model, unsplit, candidates, request)
    return (
        recommendations
        if split is None
        else recommendations.union(_recommend_by_join(model, split, request))
    )


def _get_candidate_listings(
    history: History, request: RecommendationRequest
) -> Measured:
    """Return (listing, precedence) candidates for customers whose history fits in a single row.

    These customers have a bounded number of purchases, so only the first `depth` listings of each
    shelf can be recommended. For stores with unavailable products, the first `depth` available
    listings are included.
    """
    catalog = history.catalog
    depth = history.longest_row + request.limits.length
    if catalog.is_small:
        return catalog.listings.select("listing", "product AS precedence")
    upper_bound = f"least(last_listing, first_listing + {depth - 1})"
    candidates = catalog.shelves.frame.selectExpr(
        f"explode(sequence(first_listing, {upper_bound})) AS listing"
    )
    if request.stores is not None:
        missing = catalog.describe(request.stores.missing_listings(catalog), "shelf")
        missing = checkpointed(missing.distinct())
        affected_shelves = (
            missing.select("store_id", "shelf")
            .distinct()
            .withColumn("wanted", lit(depth))
        )
        ranges = catalog.describe_shelves(
            affected_shelves, "first_listing", "last_listing"
        )
        candidates = candidates.union(
            first_unbought_listings(ranges, missing).select("listing")
        ).distinct()
    products = checkpointed(catalog.describe(candidates, "product"))
    name_ranks = with_row_index(
        products.select("product").distinct(), ["product"], "precedence"
    )
    return materialize(
        products.join(name_ranks, "product").select("listing", "precedence")
    )


def _join_store_gaps(
    packed: DataFrame, home_stores: DataFrame, gaps: DataFrame
) -> tuple[DataFrame, Callable[[CustomerBatches], CustomerBatches]]:
    """Return customers joined to their home stores, and a transform to apply to their batches.

    After the transform, each batch has the store's unavailable listings in the `missing` column.
    If small enough, these lists are broadcast so that each task receives them once, and are
    expanded for only a few customers at a time.
    """
    store_customers = packed.join(home_stores, "customer_id")
    by_store = gaps.groupBy("store_id").agg(collect_set("listing").alias("missing"))
    gap_lists = materialize(
        by_store.withColumn("gap_list", monotonically_increasing_id())
    )
    if not gap_lists.is_small:
        return (
            skew_safe_join(
                store_customers,
                gap_lists.select("store_id", "missing"),
                ["store_id"],
                "left",
            ),
            iter,
        )
    get_gap_lists = broadcast_value(
        packed.sparkSession, gap_lists.select("gap_list", "missing").fetch()
    )

    def with_gaps(batches: CustomerBatches) -> CustomerBatches:
        list_ids, missing = (
            column.combine_chunks() for column in get_gap_lists().columns
        )
        counts = missing.value_lengths()
        for customers, vectors in batches:
            indices = pc.index_in(customers["gap_list"], list_ids)
            for row_slice in variable_width_slices(
                counts.take(indices).fill_null(0).to_numpy()
            ):
                unavailable = missing.take(indices[row_slice])
                yield customers[row_slice].append_column(
                    "missing", unavailable
                ), vectors[row_slice]

    return (
        skew_safe_join(
            store_customers,
            gap_lists.select("store_id", "gap_list"),
            ["store_id"],
            "left",
        ),
        with_gaps,
    )


def _recommend_by_broadcast(
    model: Model,
    packed: DataFrame,
    candidates: Measured,
    request: RecommendationRequest,
) -> DataFrame:
    key_cols, limits, exclusion_cols, with_gaps = (
        request.owner,
        request.limits,
        ["listings"],
        iter,
    )
    if request.stores is not None:
        gaps = request.stores.missing_listings(model.catalog).join(
            candidates.lookup, "listing"
        )
        packed, with_gaps = _join_store_gaps(packed, request.stores.home_stores, gaps)
        exclusion_cols.append("missing")
    table = candidates.fetch().sort_by("listing")
    name_ranks = (
        pc.rank(table["precedence"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    )
    assortment = Assortment(table["listing"].combine_chunks(), name_ranks)
    get_assortment = broadcast_value(packed.sparkSession, assortment)
    indexed_weights = list(enumerate(map(astuple, request.weightings)))

    def recommend_batches(
        weight_slice: slice, matrix: ModelMatrix, batches: CustomerBatches
    ) -> Iterator[pa.RecordBatch]:
        local_assortment = get_assortment()
        shelf_vectors = {
            index: matrix.shelf_vectors(weights)
            for index, weights in indexed_weights[weight_slice]
        }
        for customers, vectors in with_gaps(batches):
            excluded = customers.select(exclusion_cols).columns
            for index, shelves in shelf_vectors.items():
                weighting = pa.array(np.full(len(vectors), index, np.int32))
                keys = customers.select(key_cols).append_column("weighting", weighting)
                scores = cosine_similarities(vectors, shelves)
                yield select_recommendations(
                    keys, scores, excluded, matrix.layout, local_assortment, limits
                )

    schema = f"{packed.select(key_cols).schema.toDDL()}, weighting int, {PICK_FIELDS}"
    # Each weighting needs its own matrix, so split them across tasks for large category trees.
    weight_slices = row_slices(
        max(1, len(indexed_weights)), model.matrix.links.size, CELL_BUDGET
    )
    results = (
        map_customer_batches(
            packed, model.matrix, partial(recommend_batches, weight_slice), schema
        )
        for weight_slice in weight_slices
    )
    recommendations = reduce(DataFrame.union, results)
    return model.catalog.describe(recommendations, "product", *SHELF).select(
        request.columns
    )


def _recommend_by_join(
    model: Model, history: History, request: RecommendationRequest
) -> DataFrame:
    catalog = model.catalog
    stores = request.stores
    join_keys = ["customer_id", "shelf"]
    excluded = history.rows.select("customer_id", "listing")
    if stores is not None:
        missing = materialize(stores.missing_listings(catalog).distinct())
        store_customers = stores.home_stores.join(
            history.customers, "customer_id", "left_semi"
        )
        unavailable = skew_safe_join(store_customers, missing, ["store_id"])
        excluded = excluded.union(unavailable.select(excluded.columns)).distinct()

    # Take one candidate per shelf, plus one per product that may be selected from another shelf.
    num_candidates = expr(f"least(shared_products + 1, {request.limits.length})")
    customer_shelves = catalog.with_every_shelf(history.customers)
    ranges = catalog.describe_shelves(
        customer_shelves, "first_listing", "last_listing", "shared_products"
    )
    eligible = first_unbought_listings(
        ranges.withColumn("wanted", num_candidates), catalog.describe(excluded, "shelf")
    )
    products = catalog.describe(
        checkpointed(eligible.select(*join_keys, "listing")), "product", *SHELF
    )

    def compute_scores(index: int, weights: AffinityWeights) -> DataFrame:
        similarities = compute_shelf_similarities(history, model.weighted(weights))
        return similarities.withColumn("weighting", lit(index))

    scored = reduce(
        DataFrame.union,
        (compute_scores(*args) for args in enumerate(request.weightings)),
    )
    candidates = products.join(scored, join_keys).drop("shelf", "listing")
    sort_keys = [descending_score_key("similarity")]
    recommendations = select_diverse_candidates(
        candidates, ["customer_id", "weighting"], sort_keys, request.limits
    )
    if stores is not None:
        recommendations = recommendations.join(stores.home_stores, "customer_id")
    return recommendations.select(request.columns)
