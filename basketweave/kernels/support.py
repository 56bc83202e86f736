"""Support counting: the number of rows in a batch that contain each candidate pattern.

Each candidate is a matrix row of indices into `items`.
"""

import numpy as np
import pyarrow as pa

from basketweave.kernels.batches import CELL_BUDGET, encode_members, row_slices


def _build_incidence_matrix(sets: pa.ListArray, items: pa.Array) -> np.ndarray:
    """Build a boolean item-by-set matrix marking the sets that contain each item."""
    rows, codes = encode_members(sets, items)
    incidence = np.zeros((len(items), len(sets)), bool)
    incidence[codes, rows] = True
    return incidence


def count_itemsets(
    sets: pa.ListArray,
    items: pa.Array,
    candidates: np.ndarray,
    copies: np.ndarray | None = None,
) -> np.ndarray:
    """Count itemset support by intersecting per-item bitmaps and counting the set bits.

    If given, `copies` weights each set, using one pass per bit of the weights.
    """
    counts = np.zeros(len(candidates), np.int64)
    if copies is not None:
        for bit in range(int(copies.max(initial=0)).bit_length()):
            selected_sets = sets.filter((copies >> bit) % 2 == 1)
            counts += count_itemsets(selected_sets, items, candidates) << bit
        return counts
    for set_slice in row_slices(len(sets), len(items), CELL_BUDGET):
        bitmaps = np.packbits(_build_incidence_matrix(sets[set_slice], items), axis=1)
        bitmaps = np.pad(bitmaps, ((0, 0), (0, -bitmaps.shape[1] % 8))).view(np.uint64)
        for candidate_slice in row_slices(
            len(candidates), bitmaps.shape[1] * candidates.shape[1]
        ):
            intersection = np.bitwise_and.reduce(
                bitmaps[candidates[candidate_slice]], axis=1
            )
            counts[candidate_slice] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return counts


def count_sequences(
    timelines: pa.ListArray, items: pa.Array, candidates: np.ndarray
) -> np.ndarray:
    """Count the timelines containing each candidate, using greedy subsequence matching."""
    visits = timelines.flatten()
    if len(visits) * len(items) > CELL_BUDGET and len(timelines) > 1:
        halves = timelines[: len(timelines) // 2], timelines[len(timelines) // 2 :]
        return sum(count_sequences(half, items, candidates) for half in halves)

    # Timelines are concatenated; next_visit[item, v] is one past the first match at or after v.
    no_match = len(visits) + 1
    match_ends = np.where(
        _build_incidence_matrix(visits, items),
        np.arange(1, no_match, dtype=np.int32),
        no_match,
    )
    match_ends = np.pad(match_ends, ((0, 0), (0, 2)), constant_values=no_match)
    next_visit = np.minimum.accumulate(match_ends[:, ::-1], axis=1)[:, ::-1]

    sizes = timelines.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    counts = np.zeros(len(candidates), np.int64)
    for candidate_slice in row_slices(len(candidates), len(timelines)):
        positions = ends - sizes
        for item in candidates[candidate_slice].T:
            positions = next_visit[item[:, None], positions]
        counts[candidate_slice] = (positions <= ends).sum(axis=1)
    return counts
