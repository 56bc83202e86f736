"""Sparse co-occurrence rows: an item's co-occurring items and the number of sets they share."""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from basketweave.kernels.batches import (
    group_by_size,
    flatten_lists,
    quantize_scores,
    list_row_indices,
)

BYTES_PER_SUM = 32 * 1024 * 1024


def _sum_row_batch(rows: list[np.ndarray]) -> np.ndarray:
    if len(rows) == 1:
        return rows[0]
    indices, counts = np.hstack(rows)
    distinct, inverse = np.unique(indices, return_inverse=True)
    return np.stack([distinct, np.bincount(inverse, counts).astype(np.int64)])


def sum_sparse_rows(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Sum one or more sparse rows, each a 2 x n array of ascending item indices and counts."""
    total = []
    for batch in group_by_size(rows, BYTES_PER_SUM):
        total = [_sum_row_batch(total + batch)]
    return total[0]


def count_overlaps_by_item(
    sets: pa.ListArray, mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each item and its co-occurrence row, counted over the sets where `mask` selects it."""
    members = np.split(
        flatten_lists(sets), np.cumsum(sets.value_lengths().to_numpy())[:-1]
    )
    items = flatten_lists(sets)[mask]
    set_ids = list_row_indices(sets)[mask]
    order = np.argsort(items, kind="stable")
    distinct, starts = np.unique(items[order], return_index=True)
    for item, item_set_ids in zip(
        distinct.tolist(), np.split(set_ids[order], starts[1:])
    ):
        batches = group_by_size(
            (members[i] for i in item_set_ids.tolist()), BYTES_PER_SUM
        )
        counts = (
            np.unique(np.concatenate(batch), return_counts=True) for batch in batches
        )
        yield item, sum_sparse_rows(map(np.stack, counts))


def pack_row(row: np.ndarray) -> bytes:
    """Serialize a sparse row to about one byte per entry.

    Indices are delta-encoded, then indices and counts are byte-shuffled and compressed.
    """
    values = np.concatenate([np.diff(row[0], prepend=0), row[1]])
    width = np.min_scalar_type(values.max()).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zlib.compress(byte_planes.tobytes(), 1)


def unpack_row(packed: bytes) -> np.ndarray:
    """Deserialize a sparse row written by `pack_row`."""
    byte_planes = np.frombuffer(zlib.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    row = byte_planes.T.copy().view(f"<u{packed[0]}").reshape(2, -1).astype(np.int64)
    row[0] = np.cumsum(row[0])
    return row


def top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top `k` scores, including ties."""
    quantized = quantize_scores(scores)
    return quantized >= (np.partition(quantized, -k)[-k] if len(quantized) > k else 0)
