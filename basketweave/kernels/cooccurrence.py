"""Partial co-occurrence counts: the product of two sparse binary matrices, aggregated per task."""

import math
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from basketweave.kernels.batches import (
    CELL_BUDGET,
    Members,
    encode_members,
    row_slices,
    sorted_distinct,
)

BYTES_PER_SORT = 16 * 1024 * 1024
# Pair generation allocates about a dozen arrays with one entry per member, so sets are chunked.
MEMBERS_PER_CHUNK = 1 << 17

# Chunks of distinct cell indices and their counts. A cell may reappear in a later chunk.
CellCounts = Iterator[tuple[np.ndarray, np.ndarray]]


def _chunk_sets(
    sides: list[Members], set_count: int
) -> Iterator[tuple[slice, list[Members]]]:
    """Yield consecutive ranges of whole sets with each side's members, reindexing sets from 0."""
    starts = (rows[::MEMBERS_PER_CHUNK] for rows, _ in sides)
    for start, stop in pairwise(
        np.unique(np.concatenate([[0, set_count], *starts])).tolist()
    ):
        spans = (slice(*np.searchsorted(rows, [start, stop])) for rows, _ in sides)
        chunk = [
            (rows[span] - start, codes[span])
            for (rows, codes), span in zip(sides, spans)
        ]
        yield slice(start, stop), chunk


def _sort_and_terminate_sets(sets: Members, set_count: int, end: int) -> Members:
    """Sort and deduplicate each set, terminating it with the sentinel code `end`."""
    rows, codes = sets
    keys = np.concatenate(
        [rows * (end + 1) + codes, np.arange(set_count) * (end + 1) + end]
    )
    return np.divmod(sorted_distinct(keys), end + 1)


def _generate_cells(
    base: np.ndarray, positions: np.ndarray, codes: np.ndarray, end: int
) -> Iterator[np.ndarray]:
    """Yield each `base` offset plus every code from its start position to the end of that set."""
    while len(positions):
        rhs_codes = codes[positions]
        yield base + rhs_codes
        has_next = rhs_codes < end
        base = base[has_next]
        positions = positions[has_next] + 1


class _DenseCounter:
    """Counts cells in a dense array with one entry per cell."""

    def __init__(self, size: int) -> None:
        self.counts = np.zeros(size, np.int64)

    def add(self, chunks: Iterable[np.ndarray]) -> CellCounts:
        for chunk in chunks:
            np.add.at(self.counts, chunk, 1)
        return iter(())

    def rest(self) -> CellCounts:
        for span in row_slices(len(self.counts), 1):
            cells = np.flatnonzero(self.counts[span]) + span.start
            yield cells, self.counts[cells]


class _SortBasedCounter:
    """Counts cells by sorting a buffer in place, flushing the counts whenever it is full."""

    def __init__(self, size: int) -> None:
        dtype = np.dtype(np.int32 if size <= np.iinfo(np.int32).max else np.int64)
        self.cells = np.empty(max(1, BYTES_PER_SORT // dtype.itemsize), dtype)
        self.filled = 0

    def add(self, chunks: Iterable[np.ndarray]) -> CellCounts:
        for chunk in chunks:
            while len(chunk) > (free_slots := len(self.cells) - self.filled):
                self._append(chunk[:free_slots])
                yield from self.rest()
                chunk = chunk[free_slots:]
            self._append(chunk)

    def _append(self, piece: np.ndarray) -> None:
        self.cells[self.filled : self.filled + len(piece)] = piece
        self.filled += len(piece)

    def rest(self) -> CellCounts:
        cells, self.filled = self.cells[: self.filled], 0
        cells.sort()
        for span in row_slices(len(cells), 1):
            starts = np.flatnonzero(np.diff(cells[span], prepend=-1))
            yield cells[span][starts], np.diff(starts, append=len(cells[span]))


def _create_cell_counter(size: int) -> _DenseCounter | _SortBasedCounter:
    return _DenseCounter(size) if size <= CELL_BUDGET else _SortBasedCounter(size)


def _factorize_keys(keys: pa.RecordBatch) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the distinct keys as columns, and each row's index into them."""
    group = np.zeros(keys.num_rows, np.int64)
    for column in keys.columns:
        encoded = column.dictionary_encode(null_encoding="encode")
        group = group * len(encoded.dictionary) + encoded.indices.to_numpy()
    _, first_rows, group = np.unique(group, return_index=True, return_inverse=True)
    return {name: keys[name].take(first_rows) for name in keys.column_names}, group


def assign_group_indices(
    batches: Iterable[pa.RecordBatch], by: list[str]
) -> tuple[dict[str, pa.Array], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
    """Return the distinct keys of the `by` columns, and each batch with its rows' group indices.

    All batches are held in memory unless `by` is empty.
    """
    if not by:
        return {}, ((batch, np.zeros(batch.num_rows, np.int64)) for batch in batches)
    batches = list(batches)
    keys, group = _factorize_keys(
        pa.concat_batches([batch.select(by) for batch in batches])
    )
    return keys, zip(
        batches, np.split(group, np.cumsum([batch.num_rows for batch in batches]))
    )


def _pair_cells(
    group: np.ndarray, end: int, sets: Members, successors: Members | None = None
) -> Iterator[np.ndarray]:
    """Yield the flat index of every pair in a (group, lhs, rhs) count array."""
    rows, codes = _sort_and_terminate_sets(sets, len(group), end)
    base = (group[rows] * (end + 1) + codes) * (end + 1)
    if successors is None:
        item_positions = np.flatnonzero(codes < end)
        yield base[codes == end] + end
        yield from _generate_cells(base[item_positions], item_positions + 1, codes, end)
    else:
        next_rows, next_codes = _sort_and_terminate_sets(successors, len(group), end)
        yield from _generate_cells(
            base, np.searchsorted(next_rows, rows), next_codes, end
        )


class PairCounter:
    """Counts pairs of the sorted `items` in a fixed-size array, regardless of the number of sets.

    The `keys` columns have one row per group of sets; with no keys, all sets are in group 0. Sum
    the (keys, lhs, rhs, freq) rows from every `add` call and a final `rest` call to get the totals.
    """

    def __init__(self, items: pa.Array, keys: dict[str, pa.Array]) -> None:
        self.keys, self.end = keys, len(items)
        self.names = pa.concat_arrays([items, pa.nulls(1, items.type)])
        self.shape = (
            max(map(len, keys.values()), default=1),
            self.end + 1,
            self.end + 1,
        )
        self.counter = _create_cell_counter(math.prod(self.shape))

    def add(self, group: np.ndarray, *sides: Members) -> Iterator[pa.RecordBatch]:
        """Count pairs within sets, or across sets and their successors; yield flushed counts."""
        for span, chunk in _chunk_sets(list(sides), len(group)):
            yield from self._rows(
                self.counter.add(_pair_cells(group[span], self.end, *chunk))
            )

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Return the remaining counts that `add` has not yielded."""
        return self._rows(self.counter.rest())

    def _rows(self, cell_counts: CellCounts) -> Iterator[pa.RecordBatch]:
        for cells, freq in cell_counts:
            for span in row_slices(len(cells), len(self.keys) + 3):
                group, lhs, rhs = np.unravel_index(cells[span], self.shape)
                keys = {name: values.take(group) for name, values in self.keys.items()}
                pairs = {"lhs": self.names.take(lhs), "rhs": self.names.take(rhs)}
                yield pa.record_batch({**keys, **pairs, "freq": freq[span]})


def partial_counts(
    keys: pa.RecordBatch,
    items: pa.Array,
    sets: Members,
    successors: Members | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield (keys, lhs, rhs, freq) rows, given one row of `keys` per set and the sorted `items`.

    Counts pairs with lhs < rhs within each set or, if `successors` is given, every lhs of a set
    with every rhs of its successor. Every set also contains a null sentinel, which sorts last.
    """
    distinct_keys, group = _factorize_keys(keys)
    counter = PairCounter(items, distinct_keys)
    yield from counter.add(
        group, *([sets] if successors is None else [sets, successors])
    )
    yield from counter.rest()


def count_frequent_pairs(
    batches: Iterable[pa.ListArray], items: pa.Array, tolerance: float
) -> pa.RecordBatch:
    """Return approximate (lhs, rhs, freq) counts for pairs of the sorted `items`.

    Each pair is undercounted by at most `tolerance` times the number of sets.

    Uses lossy counting (Manku and Motwani, 2002) with one summary for all batches. A newly inserted
    pair may have been pruned earlier, so its maximum error is the error bound at insertion. It is
    pruned whenever its count plus that error is within the current bound, so rare pairs never
    accumulate.
    """
    end, sets_seen = len(items), 0
    cells, freq, max_error = np.zeros((3, 0), np.int64)
    for sets in batches:
        _, codes = _sort_and_terminate_sets(encode_members(sets, items), len(sets), end)
        item_positions = np.flatnonzero(codes < end)
        chunks = _generate_cells(
            codes[item_positions] * (end + 1), item_positions + 1, codes, end
        )
        counter = _create_cell_counter((end + 1) ** 2)
        for new_cells, new_freq in chain(counter.add(chunks), counter.rest()):
            merged = sorted_distinct(np.concatenate([cells, new_cells]))
            counts = np.repeat([[0], [int(tolerance * sets_seen)]], len(merged), axis=1)
            counts[:, np.searchsorted(merged, cells)] = freq, max_error
            counts[0, np.searchsorted(merged, new_cells)] += new_freq
            cells, (freq, max_error) = merged, counts
        sets_seen += len(sets)
        keep_mask = (freq + max_error > tolerance * sets_seen) & (
            cells % (end + 1) < end
        )
        cells = cells[keep_mask]
        freq = freq[keep_mask]
        max_error = max_error[keep_mask]
    lhs, rhs = np.divmod(cells, end + 1)
    return pa.record_batch(
        {"lhs": items.take(lhs), "rhs": items.take(rhs), "freq": freq}
    )
