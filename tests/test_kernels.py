"""Property-based tests comparing task-level kernels with naive implementations on small inputs."""

from collections import Counter
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.kernels import cooccurrence
from basketweave.kernels.batches import encode_members
from basketweave.kernels.cooccurrence import count_frequent_pairs, partial_counts
from basketweave.kernels.cosine import ShelfLayout
from basketweave.kernels.lists import Assortment, select_recommendations
from basketweave.kernels.overlaps import count_overlaps_by_item, pack_row, unpack_row
from basketweave.kernels.receipts import category_bags, distinct_numbers
from basketweave.kernels.support import count_itemsets, count_sequences
from basketweave.settings import ListLimits
from tests import brute_force

ITEMS = pa.array(range(6))
SETS = st.lists(st.lists(st.integers(0, 5), max_size=8), min_size=1, max_size=12)
RECEIPTS = st.lists(
    st.none() | st.lists(st.none() | st.integers(0, 5), max_size=8), max_size=12
)

DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def as_lists(sets) -> pa.ListArray:
    return pa.array(sets, pa.list_(pa.int64()))


def sum_batch_counts(batches) -> Counter:
    counts = Counter()
    for batch in batches:
        for *key, freq in zip(*batch.to_pydict().values()):
            counts[tuple(key)] += freq
    return counts


@DETERMINISTIC_SETTINGS
@given(
    RECEIPTS,
    st.dictionaries(st.integers(0, 5), st.lists(st.integers(0, 9), min_size=1)),
)
def test_maps_receipts_to_distinct_product_codes(receipts, codes_by_product):
    products = pa.array(codes_by_product.keys(), pa.int64())
    lookup = pa.table(
        {"product": products, "codes": as_lists(codes_by_product.values())}
    )
    assert distinct_numbers(as_lists(receipts), lookup)["codes"].to_pylist() == [
        sorted(
            {
                code
                for entry in receipt or []
                for code in codes_by_product.get(entry, [])
            }
        )
        for receipt in receipts
    ]


@DETERMINISTIC_SETTINGS
@given(RECEIPTS)
def test_category_bags_contain_one_category_per_distinct_product(receipts):
    lookup = {
        "product": [1, 2, 4],
        "class": ["B", "A", "A"],
        "subclass": ["z", "x", "x"],
    }
    bags = category_bags(as_lists(receipts), pa.table(lookup))
    for level in ("class", "subclass"):
        assert bags[f"{level}_groceries"].to_pylist() == [
            [
                category
                for entry, category in zip(lookup["product"], lookup[level])
                if entry in (receipt or [])
            ]
            for receipt in receipts
        ]


@DETERMINISTIC_SETTINGS
@given(SETS, st.sampled_from([1, 10_000]))
def test_counts_pairs_within_sets(sets, cell_budget):
    groups = [[None, "a", "b"][len(items) % 3] for items in sets]
    expected = Counter(
        (group, *pair)
        for group, items in zip(groups, sets)
        for pair in [*combinations([*sorted(set(items)), None], 2), (None, None)]
    )
    group_keys = pa.record_batch({"group": pa.array(groups, pa.string())})
    with patch.object(cooccurrence, "CELL_BUDGET", cell_budget):
        assert (
            sum_batch_counts(
                partial_counts(group_keys, ITEMS, encode_members(as_lists(sets), ITEMS))
            )
            == expected
        )


@DETERMINISTIC_SETTINGS
@given(SETS)
def test_counts_pairs_across_sets(sets):
    expected = Counter(
        pair
        for lhs_items, rhs_items in zip(sets, sets[::-1])
        for pair in product({*lhs_items, None}, {*rhs_items, None})
    )
    empty_keys = pa.record_batch({"items": as_lists(sets)}).select([])
    encoded_sides = (
        encode_members(as_lists(side), ITEMS) for side in (sets, sets[::-1])
    )
    assert (
        sum_batch_counts(partial_counts(empty_keys, ITEMS, *encoded_sides)) == expected
    )


@DETERMINISTIC_SETTINGS
@given(SETS)
def test_sparse_rows_match_dense_cooccurrence_matrix(sets):
    incidence = np.array([[item in items for item in range(6)] for items in sets], int)
    distinct_items = as_lists([list(set(items)) for items in sets])
    matrix = np.zeros((6, 6), int)
    for item, row in count_overlaps_by_item(
        distinct_items, np.ones(incidence.sum(), bool)
    ):
        column_indices, counts = unpack_row(pack_row(row << 8 * item)) >> 8 * item
        matrix[item, column_indices] = counts
    assert matrix.tolist() == (incidence.T @ incidence).tolist()


@DETERMINISTIC_SETTINGS
@given(st.lists(SETS, max_size=6), st.sampled_from([0.01, 0.1, 0.3]))
def test_frequent_pair_undercount_is_within_tolerance(batches, tolerance):
    sets = [sorted(set(items)) for batch in batches for items in batch]
    exact = Counter(pair for items in sets for pair in combinations(items, 2))
    approx = sum_batch_counts(
        [count_frequent_pairs(map(as_lists, batches), ITEMS, tolerance)]
    )
    assert approx <= exact and max(
        (exact - approx).values(), default=0
    ) <= tolerance * len(sets)


def test_prunes_infrequent_pairs_across_batches():
    rare_items = np.random.default_rng(0).integers(2, 3000, (10, 2000, 6)).tolist()
    batches = [as_lists([[0, 1, *items] for items in batch]) for batch in rare_items]
    with patch.object(cooccurrence, "BYTES_PER_SORT", 50_000):
        pair_counts = count_frequent_pairs(
            batches, pa.array(range(3000)), tolerance=0.01
        )
    assert sum_batch_counts([pair_counts]) == {(0, 1): 20_000}


@DETERMINISTIC_SETTINGS
@given(SETS)
def test_itemset_counts(sets):
    candidates = list(combinations(range(6), 3))
    expected = [
        sum(set(candidate) <= set(items) for items in sets) for candidate in candidates
    ]
    assert (
        count_itemsets(as_lists(sets), ITEMS, np.array(candidates)).tolist() == expected
    )
    weights = np.full(len(sets), 5)
    assert count_itemsets(
        as_lists(sets), ITEMS, np.array(candidates), weights
    ).tolist() == [5 * count for count in expected]


@DETERMINISTIC_SETTINGS
@given(st.lists(SETS, min_size=1, max_size=4))
def test_sequence_counts(timelines):
    def contains_subsequence(timeline, sequence) -> bool:
        visits = iter(timeline)
        return all(any(item in visit for visit in visits) for item in sequence)

    candidates = list(product(range(3), repeat=3))
    expected = [
        sum(contains_subsequence(timeline, candidate) for timeline in timelines)
        for candidate in candidates
    ]
    timeline_array = pa.array(timelines, pa.list_(pa.list_(pa.int64())))
    assert (
        count_sequences(timeline_array, ITEMS, np.array(candidates)).tolist()
        == expected
    )


@DETERMINISTIC_SETTINGS
@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.integers(0, 4), st.integers(0, 5)), min_size=1
    ),
    SETS,
    st.builds(ListLimits, st.integers(1, 6), st.integers(1, 3)),
    st.integers(0, 1000),
)
def test_recommendations_match_brute_force_scan(listing_set, purchases, limits, seed):
    listings = sorted(listing_set)
    categories = sorted({listing[:2] for listing in listings})
    offsets = [
        sum(listing[:2] < category for listing in listings) for category in categories
    ]
    class_ids, subclass_ids = np.array(categories).T
    layout = ShelfLayout(
        np.array([*offsets, len(listings)]), ITEMS, class_ids, ITEMS, subclass_ids
    )
    precedence = np.unique([listing[2] for listing in listings], return_inverse=True)[1]
    score_values = [np.nan, 0.0, 0.5, 0.5 + 1e-13, 1.0]
    similarities = np.random.default_rng(seed).choice(
        score_values, (len(purchases), len(categories))
    )
    excluded = [
        [i for i, listing in enumerate(listings) if listing[2] in purchased[:3]]
        for purchased in purchases
    ]

    rows = pa.record_batch({"row": range(len(purchases))})
    assortment = Assortment(pa.array(range(len(listings))), precedence)
    results = select_recommendations(
        rows, similarities, [as_lists(excluded)], layout, assortment, limits
    ).to_pylist()

    for row_index, (purchased, scores) in enumerate(
        zip(purchases, np.nan_to_num(similarities, nan=-1).round(9))
    ):
        candidates = [
            (item, *category)
            for *category, item in listings
            if item not in purchased[:3]
        ]
        ranked = sorted(
            candidates,
            key=lambda candidate: (-scores[categories.index(candidate[1:])], candidate),
        )
        expected = brute_force.select_diverse(ranked, limits.length, limits.per_class)
        selected = [
            listings[result["listing"]]
            for result in results
            if result["row"] == row_index
        ]
        assert [(item, *category) for *category, item in selected] == expected
