"""Conversions between Arrow list columns and NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.functions.scores import SCORE_SCALE

# Maximum matrix cells held in memory per task, and per slice so that it fits in the CPU cache.
CELL_BUDGET = 1 << 22
CELLS_PER_SLICE = 1 << 18

# Nonzero cells of a binary matrix in coordinate (COO) format: set indices and item codes.
Members = tuple[np.ndarray, np.ndarray]

Piece = TypeVar("Piece", np.ndarray, pa.RecordBatch)


def list_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Flatten numeric lists into a single NumPy array."""
    return lists.flatten().to_numpy()


def encode_members(sets: pa.ListArray, items: pa.Array) -> Members:
    """Encode the members of `sets` by their index in `items`, dropping unmatched members."""
    codes = pc.index_in(sets.flatten(), items).fill_null(-1).to_numpy()
    return list_row_indices(sets)[codes >= 0], codes[codes >= 0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative `values`."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def to_lists(rows: np.ndarray, row_count: int, **fields: np.ndarray) -> pa.ListArray:
    """Build one list of structs per row. Elements must be sorted by row index."""
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


def to_matrix(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build a dense matrix from coordinates and values, summing duplicate entries."""
    return np.bincount(rows * shape[1] + columns, values, shape[0] * shape[1]).reshape(
        shape
    )


def vectors_to_matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Stack vectors of length `size` as the rows of a matrix."""
    return flatten_lists(vectors).reshape(-1, size)


def from_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores exactly as the column function `quantize_score` does."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def row_slices(
    row_count: int, width: int, cells: int = CELLS_PER_SLICE
) -> Iterator[slice]:
    """Split rows of `width` columns into consecutive slices of about `cells` cells."""
    step = max(1, cells // max(width, 1))
    return (slice(start, start + step) for start in range(0, row_count, step))


def variable_width_slices(
    widths: np.ndarray, cells: int = CELLS_PER_SLICE
) -> Iterator[slice]:
    """Split variable-width rows into consecutive slices of at most `cells` cells.

    A row that exceeds the limit gets its own slice.
    """
    ends, start = np.cumsum(widths, dtype=np.int64), 0
    while start < len(ends):
        budget_stop = np.searchsorted(
            ends, ends[start] - widths[start] + cells, "right"
        )
        stop = max(start + 1, int(budget_stop))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], width: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches with `variable_width_slices`, sizing each row as `width` plus its list lengths.

    Spark puts thousands of rows in a batch even when they are wide, and processing their elements
    takes several times the batch's size in memory.
    """
    for batch in batches:
        lists = (column for column in batch.columns if pa.types.is_list(column.type))
        lengths = (column.value_lengths().fill_null(0).to_numpy() for column in lists)
        for row_slice in variable_width_slices(
            sum(lengths, np.full(batch.num_rows, width))
        ):
            yield batch[row_slice]


def top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top `k` finite scores.

    Ties are broken by the lowest column index.
    """
    scores = scores.copy()
    rows = np.arange(len(scores))
    top_columns = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    is_finite = np.empty(top_columns.shape, bool)
    for rank in range(top_columns.shape[1]):
        top_columns[:, rank] = columns = scores.argmax(axis=1)
        is_finite[:, rank] = np.isfinite(scores[rows, columns])
        scores[rows, columns] = -np.inf
    return np.nonzero(is_finite)[0], top_columns[is_finite]


def group_by_size(chunks: Iterable[Piece], size_bytes: int) -> Iterator[list[Piece]]:
    """Group consecutive chunks into lists of about `size_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= size_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
