"""Recommendation selection under list limits, vectorized over a batch of customers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketweave.kernels.batches import quantize_scores, encode_members, sorted_distinct
from basketweave.kernels.cosine import ShelfLayout
from basketweave.settings import ListLimits

CLOSED = -1
PICK_FIELDS = "rank int, listing bigint, similarity double"


@dataclass(frozen=True)
class Assortment:
    """The listings eligible for recommendation, sorted by shelf and then by `precedence`.

    Precedence is a zero-based tie-breaker, with lower values ranked first. Listings with the same
    precedence are the same product.
    """

    listings: pa.Array
    precedence: np.ndarray


def select_recommendations(
    customers: pa.RecordBatch,
    scores: np.ndarray,
    exclusions: Sequence[pa.ListArray],
    layout: ShelfLayout,
    assortment: Assortment,
    limits: ListLimits,
) -> pa.RecordBatch:
    """Return a `customers` row with `PICK_FIELDS` per recommendation, given `scores` by shelf.

    `exclusions` holds the listings to exclude for each customer. Only the first eligible listing
    on each shelf is considered, and each iteration advances all customers at once.
    """
    precedence = assortment.precedence
    all_rows = np.arange(len(scores))
    shelf_of = layout.shelves_of(assortment.listings.to_numpy())
    bounds = np.searchsorted(shelf_of, np.arange(scores.shape[1] + 1))
    size = len(shelf_of)
    encoded = (encode_members(listings, assortment.listings) for listings in exclusions)
    excluded = sorted_distinct(
        np.hstack([rows * size + slots for rows, slots in encoded])
    )
    eligible_before = excluded - np.arange(len(excluded))
    scaled_scores = (
        np.nan_to_num(quantize_scores(scores) + 2, nan=1).astype(np.int64) * size
    )

    def find_next_eligible(
        rows: np.ndarray, shelves: np.ndarray, start: np.ndarray
    ) -> tuple:
        """Return the first eligible slot from `start` and its priority (`CLOSED` if off-shelf)."""
        ordinal = rows * size + start - np.searchsorted(excluded, rows * size + start)
        slots = (
            ordinal + np.searchsorted(eligible_before, ordinal, "right") - rows * size
        )
        priority = scaled_scores[rows, shelves] - precedence.take(slots, mode="clip")
        return slots, np.where(slots < bounds[shelves + 1], priority, CLOSED)

    heads, priorities = find_next_eligible(
        all_rows[:, None], np.arange(scores.shape[1]), bounds[:-1]
    )
    selected = np.full((len(scores), limits.length), CLOSED)
    products = selected.copy()
    lengths = np.zeros(len(scores), np.int64)
    class_counts = np.zeros((len(scores), len(layout.classes)), np.int64)
    while True:
        best_shelf = priorities.argmax(axis=1)
        slot = heads[all_rows, best_shelf]
        is_active = (priorities[all_rows, best_shelf] > CLOSED) & (
            lengths < limits.length
        )
        if not is_active.any():
            break

        # If the product was already selected from another shelf, advance to the next listing.
        is_duplicate = (products == precedence.take(slot, mode="clip")[:, None]).any(
            axis=1
        )
        rows = np.flatnonzero(is_active & is_duplicate)
        cells = rows, best_shelf[rows]
        heads[cells], priorities[cells] = find_next_eligible(*cells, slot[rows] + 1)

        # Otherwise select it, then exclude shelves in its subclass and in any class at its limit.
        is_selected = is_active & ~is_duplicate
        rows = np.flatnonzero(is_selected)
        cells = rows, lengths[rows]
        selected[cells], products[cells] = slot[rows], precedence[slot[rows]]
        lengths[rows] += 1
        class_counts[rows, layout.class_of[best_shelf[rows]]] += 1
        used_subclass = np.where(is_selected, layout.subclass_of[best_shelf], CLOSED)
        is_class_full = (class_counts >= limits.per_class)[:, layout.class_of]
        priorities[is_class_full | (layout.subclass_of == used_subclass[:, None])] = (
            CLOSED
        )

    rows, positions = np.nonzero(selected > CLOSED)
    slots = selected[rows, positions]
    return (
        customers.take(rows)
        .append_column("rank", pa.array(positions + 1, pa.int32()))
        .append_column("listing", assortment.listings.take(slots))
        .append_column(
            "similarity", pa.array(scores[rows, shelf_of[slots]], from_pandas=True)
        )
    )
