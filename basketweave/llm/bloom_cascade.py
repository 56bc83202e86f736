"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first level contains the listed keys. The second contains the first level's false positives from
the rest of the universe, the third contains the second level's false positives from the listed
keys, and so on until none remain. A key is listed if it passes an odd number of levels.

Each level is partitioned into blocks that tasks build, write to the shared directory and
memory-map, so a list of any size can be queried without a join or a broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from basketweave.llm.shared_files import map_arrays, save_arrays
from basketweave.llm.texts import lengths_to_bounds, mix_hashes, run_starts, xxh64
from basketweave.runtime.staging import Measured, materialize, new_staging_path

KEYS_PER_BLOCK = 1 << 22
MIN_BITS = 64

# Per-level limit, in bits, on the blocks a task keeps memory-mapped between batches.
OPEN_BITS = 1 << 29

# Must match the seed of Spark's xxhash64, which assigns keys to blocks.
BLOCK_SEED = 42


@dataclass(frozen=True)
class _Level:
    folder: str
    seed: int
    blocks: int
    block_bits: int
    probes: int
    filled: frozenset[int] = frozenset()
    _opened: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def build(
        cls, keys: Measured, num_negatives: int, seed: int, keys_per_block: int
    ) -> "_Level":
        """Build a filter sized for fewer false positives among `num_negatives` than it has keys."""
        probes = max(1, math.ceil(math.log2(2 * max(num_negatives, 1) / keys.rows)))
        num_blocks = math.ceil(keys.rows / keys_per_block)
        block_bits = max(
            MIN_BITS, math.ceil(keys.rows / num_blocks * probes / math.log(2))
        )
        level = cls(
            new_staging_path(keys.frame.sparkSession, "bloom"),
            seed,
            num_blocks,
            block_bits,
            probes,
        )

        def write_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = None
            bitmap = np.zeros(-(-block_bits // 8), np.uint8)
            for batch in batches:
                block = batch.select(["block"]).slice(0, 1)
                for positions in level._places(batch["key"].cast(pa.large_binary())):
                    np.bitwise_or.at(
                        bitmap, positions >> 3, (1 << (positions & 7)).astype(np.uint8)
                    )
            if block:
                save_arrays(
                    f"{level.folder}/{block['block'][0].as_py()}.arrow", octets=bitmap
                )
                yield block

        keys_with_block = keys.frame.withColumn(
            "block", pmod(xxhash64("key"), lit(num_blocks)).cast("int")
        )
        written_blocks = keys_with_block.repartitionById(
            num_blocks, "block"
        ).mapInArrow(write_block, "block int")
        return replace(
            level, filled=frozenset(row.block for row in written_blocks.collect())
        )

    def _places(self, keys: pa.LargeBinaryArray) -> Iterator[np.ndarray]:
        hashes = xxh64(keys, self.seed)
        for _ in range(self.probes):
            hashes = mix_hashes(hashes)
            yield (hashes % np.uint64(self.block_bits)).astype(np.int64)

    def passes(self, keys: pa.LargeBinaryArray) -> np.ndarray:
        block_ids = xxh64(keys, BLOCK_SEED).view(np.int64) % self.blocks
        order = np.argsort(block_ids)
        positions = np.stack(list(self._places(keys)), axis=1)
        passed = np.zeros(len(keys), bool)
        for rows in np.split(order, run_starts(block_ids[order]))[1:]:
            if (block := int(block_ids[rows[0]])) in self.filled:
                probed = positions[rows]
                passed[rows] = (
                    self._octets(block)[probed >> 3] >> (probed & 7) & 1
                ).all(axis=1)
        return passed

    def _octets(self, block: int) -> np.ndarray:
        if block in self._opened:
            return self._opened[block]
        bitmap = map_arrays(f"{self.folder}/{block}.arrow")["octets"]
        if len(self._opened) * self.block_bits < OPEN_BITS:
            self._opened[block] = bitmap
        return bitmap

    def sift(self, keys: DataFrame) -> DataFrame:
        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(self.passes(batch["key"].cast(pa.large_binary())))

        return keys.mapInArrow(filter_batches, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade. Keys outside its universe may produce false positives."""

    levels: tuple[_Level, ...]

    @classmethod
    def build(
        cls,
        listed: DataFrame,
        universe: DataFrame,
        keys_per_block: int = KEYS_PER_BLOCK,
    ) -> "BloomCascade":
        """Build from two DataFrames with one string column each, ignoring nulls and duplicates."""
        positives, negatives = (
            materialize(df.toDF("key").dropna().distinct()) for df in (listed, universe)
        )
        levels = []
        while positives.rows:
            level = _Level.build(
                positives, negatives.rows, BLOCK_SEED + 1 + len(levels), keys_per_block
            )
            false_positives = level.sift(negatives.frame)
            if not levels:
                false_positives = false_positives.subtract(positives.frame)
            levels.append(level)
            positives, negatives = (
                materialize(false_positives.repartition(level.blocks)),
                positives,
            )
        return cls(tuple(levels))

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean mask of the keys that are listed. Keys must not be null."""
        encoded = keys.cast(pa.large_binary()).dictionary_encode()
        is_listed = np.zeros(len(encoded.dictionary), bool)
        passing = np.arange(len(encoded.dictionary))
        for level in self.levels:
            passing = passing[level.passes(encoded.dictionary.take(passing))]
            is_listed[passing] ^= True
        return is_listed[encoded.indices.to_numpy()]

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column down to the keys that are listed."""

        @arrow_udf("array<string>")
        def listed(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            lengths = key_lists.value_lengths().fill_null(0).to_numpy()
            is_listed = self.holds(flat_keys)
            offsets = lengths_to_bounds(is_listed)[lengths_to_bounds(lengths)].astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_listed))

        return listed(keys)
