"""Catalog lookups for batches of receipts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.kernels.batches import (
    flatten_lists,
    encode_members,
    list_row_indices,
    sorted_distinct,
)


def _lookup_listings(names: pa.Array, known: pa.Table) -> pa.Array:
    return known["listing"].combine_chunks().take(pc.index_in(names, known["product"]))


def _collect_lists(
    rows: np.ndarray, row_count: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(row_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _collect_sets(rows: np.ndarray, row_count: int, ids: np.ndarray) -> pa.ListArray:
    packed_keys = sorted_distinct((rows << 32) + ids)
    return _collect_lists(packed_keys >> 32, row_count, packed_keys & 0xFFFFFFFF)


def distinct_numbers(
    receipts: pa.ListArray, known: pa.Table
) -> dict[str, pa.ListArray]:
    """Return the distinct numeric IDs of each receipt's entries.

    `known` is a lookup table with one row per product and a list column for each type of ID.
    """
    rows, product_indices = encode_members(receipts, known["product"])
    id_sets = {}
    for name in known.drop_columns("product").column_names:
        ids = known[name].combine_chunks().take(product_indices)
        id_sets[name] = _collect_sets(
            rows[list_row_indices(ids)], len(receipts), flatten_lists(ids)
        )
    return id_sets


def category_bags(receipts: pa.ListArray, known: pa.Table) -> dict[str, pa.ListArray]:
    """Return the subclass and class of each distinct product per receipt, in `known` row order."""
    rows, product_indices = encode_members(receipts, known["product"])
    purchased = _collect_sets(rows, len(receipts), product_indices)

    def lookup(level: str) -> pa.ListArray:
        names = known[level].combine_chunks().take(purchased.values)
        return pa.ListArray.from_arrays(purchased.offsets, names)

    return {
        "subclass_groceries": lookup("subclass"),
        "class_groceries": lookup("class"),
    }


def split_entries(receipts: pa.ListArray, known: pa.Table) -> dict[str, pa.ListArray]:
    """Split each receipt into matched `listings` and unmatched names (`strays`), both sorted.

    Keeps duplicates and drops null entries.
    """
    names = receipts.flatten()
    rows = list_row_indices(receipts)
    listing_ids = _lookup_listings(names, known).cast(pa.int32())

    def collect_sorted(values: pa.Array) -> pa.ListArray:
        entries = pa.record_batch({"row": rows, "value": values}).drop_null()
        entries = entries.sort_by([("row", "ascending"), ("value", "ascending")])
        return _collect_lists(
            entries["row"].to_numpy(), len(receipts), entries["value"]
        )

    unmatched = pc.if_else(listing_ids.is_null(), names, None)
    return {
        "listings": collect_sorted(listing_ids),
        "strays": collect_sorted(unmatched),
    }
