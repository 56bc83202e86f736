"""Shuffle partial counts as compressed blocks, a tenth of the size of the equivalent rows.

A tally is an unsigned integer matrix with one column per key. The leading rows hold the key
components and the remaining rows hold the counts. Spark shuffles one block per batch and shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, spark_partition_id

from basketweave.kernels.batches import group_by_size
from basketweave.llm.hash_arrays import HashArrays, hash_columns, downcast
from basketweave.llm.texts import run_starts

BLOCK_COLUMNS = "shard int, keys int, planes array<array<binary>>"
BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "keys": pa.int32(), "planes": pa.list_(pa.list_(pa.binary()))}
)

MERGED_AT_ONCE_BYTES = 64 << 20


def stack_tally(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Stack `rows` into a tally, as uint32 if all values fit and uint64 otherwise."""
    fits_uint32 = all(row.max(initial=0) < 1 << 32 for row in rows)
    return np.stack(
        rows, dtype=np.uint32 if fits_uint32 else np.uint64, casting="unsafe"
    )


def _compress_tally(tally: np.ndarray) -> list[list[bytes]]:
    """Split each row into byte planes and compress them. The first row is delta-encoded."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [np.diff(tally[0], prepend=np.uint8(0)), *tally[1:]]
    return [
        [
            compressor.compress(row.view(np.uint8)[byte :: row.itemsize].tobytes())
            for byte in range((int(row.max()).bit_length() + 7) // 8)
        ]
        for row in rows
    ]


def _decompress_tallies(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for block in (block for batch in batches for block in batch.to_pylist()):
        tally = np.zeros((len(block["planes"]), block["keys"]), np.uint64)
        for row, planes in zip(tally.view(np.uint8), block["planes"]):
            for byte, plane in enumerate(planes):
                row[byte::8] = np.frombuffer(decompressor.decompress(plane), np.uint8)
        np.cumsum(tally[0], out=tally[0])
        yield stack_tally(tally)


@dataclass(frozen=True)
class ShardedCounts:
    """Aggregates counts into the shards of `table`, for keys with `key_rows` components.

    A batch is split into at most `fan_out` blocks. More shards require extra shuffle stages, each
    of which sums by key again, so blocks stay large and hot keys are tree-aggregated.
    """

    table: HashArrays
    key_rows: int
    fan_out: int = 1024

    def blocks(self, tally: np.ndarray, span: int | None = None) -> pa.RecordBatch:
        """Sum `tally` by key and encode it as one block per `span` consecutive shards."""
        span = span or self._spans[0]
        hashes = hash_columns(tally[: self.key_rows])
        targets = self.table.shard_of(hashes).astype(np.uint64) // span
        # Sort by target, first key component and hash to group equal keys and keep deltas small.
        first_bits = max(1, int(tally[0].max(initial=0)).bit_length())
        target_bits = max(1, int(targets.max(initial=0)).bit_length())
        sort_key = (
            tally[0] << np.uint64(64 - first_bits) | hashes >> first_bits
        ) >> target_bits
        order = np.argsort(targets << (64 - target_bits) | sort_key)
        tally, first_indices = self._added_up(tally, hashes, order)
        starts = run_starts(targets[first_indices])
        parts = zip(
            targets[first_indices[starts]].tolist(), np.hsplit(tally, starts)[1:]
        )
        rows = [
            {"shard": k * span, "keys": len(t[0]), "planes": _compress_tally(t)}
            for k, t in parts
        ]
        return pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle the blocks into one partition per shard.

        A block's intermediate routing depends only on its source, so a retried task sends the same
        sums to the same partitions, regardless of how it splits them into blocks.
        """

        def reaggregate(
            span: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for tallies in group_by_size(
                _decompress_tallies(batches), MERGED_AT_ONCE_BYTES
            ):
                yield self.blocks(np.hstack(tallies), span)

        for span, next_span in zip(self._spans, self._spans[1:]):
            num_tasks = least(lit(span), self.table.shards - col("shard"))
            routed = blocks.withColumn(
                "task", col("shard") + spark_partition_id() % num_tasks
            )
            shuffled = routed.repartitionById(self.table.shards, "task")
            blocks = shuffled.mapInArrow(partial(reaggregate, next_span), BLOCK_COLUMNS)
        return blocks.repartitionById(self.table.shards, "shard")

    def total(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Merge a partition from `deliver` and yield (shard, sorted hashes, tally) unless empty."""
        merged = []
        for tallies in group_by_size(
            _decompress_tallies(batches), MERGED_AT_ONCE_BYTES
        ):
            tally = np.hstack(merged + tallies)
            tallies.clear()
            hashes = hash_columns(tally[: self.key_rows])
            tally, first_indices = self._added_up(tally, hashes, np.argsort(hashes))
            merged, hashes = [tally], hashes[first_indices]
        if merged:
            yield int(self.table.shard_of(hashes[:1])[0]), hashes, tally

    @property
    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.table.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _added_up(
        self, tally: np.ndarray, hashes: np.ndarray, order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum each run of equal hashes in `order`. Also return each run's first column index."""
        starts = run_starts(hashes[order])
        first_indices = order[starts]
        run_ends = np.append(starts, len(order))[1:] - 1
        cumulative = (np.cumsum(row[order])[run_ends] for row in tally[self.key_rows :])
        sums = [downcast(np.diff(totals, prepend=np.uint8(0))) for totals in cumulative]
        return (
            stack_tally(
                [*(row[first_indices] for row in tally[: self.key_rows]), *sums]
            ),
            first_indices,
        )
