"""Read-only lookup table from 64-bit hashes to counts, as sorted arrays that workers memory-map."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from basketweave.llm.shared_files import is_mounted, map_arrays, save_arrays
from basketweave.llm.texts import mix_hashes, run_starts
from basketweave.runtime.files import list_folder

PAGE_BITS = 16
MAPPED_SHARDS = 4096

# Per-task cache limit for a table's shards when the files cannot be memory-mapped.
HELD_BYTES = 256 << 20


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per column of a uint64 matrix."""
    hashes = mix_hashes(columns[0])
    for row in columns[1:]:
        hashes = mix_hashes(hashes ^ row)
    return hashes


def downcast(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative `numbers` to the smallest dtype that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


@dataclass(frozen=True)
class HashArrays:
    """Lookup table with `width` counts per hash, stored as `shards` files under `folder`.

    A shard's hashes are sorted and split into pages by their 16-bit prefix. With `whole_hashes` all
    64 bits are stored; otherwise only the 32 bits after the prefix, which gives one false positive
    per 2^48 / (entries in the shard) lookups of missing hashes. Rows of counts are
    dictionary-encoded.
    """

    folder: str
    shards: int
    width: int
    whole_hashes: bool = False
    filled: frozenset[int] = frozenset()
    _mapped: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each hash."""
        return downcast(
            hashes - hashes // np.uint64(self.shards) * np.uint64(self.shards)
        )

    def save_shard(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a complete shard from sorted `hashes` and one column of `counts` per hash."""
        codes = pa.array(hash_columns(counts)).dictionary_encode()
        column_by_code = np.empty(len(codes.dictionary), np.int64)
        column_by_code[codes.indices.to_numpy()] = np.arange(len(hashes))
        pages = np.arange((1 << PAGE_BITS) + 1, dtype=np.uint64)
        save_arrays(
            f"{self.folder}/{shard}.arrow",
            pages=downcast(np.searchsorted(hashes >> (64 - PAGE_BITS), pages)),
            keys=self._keys(hashes),
            codes=downcast(codes.indices.to_numpy()),
            counts=downcast(counts[:, column_by_code].T.ravel()),
        )

    def listed(self, spark: SparkSession) -> "HashArrays":
        """List the stored shards and return a copy of the table that is ready for lookups."""
        names = (name.partition(".")[0] for name in list_folder(spark, self.folder))
        return replace(self, filled=frozenset(int(name) for name in names if name))

    def distribution(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first count and the frequency of each distinct row of counts in a shard."""
        if shard not in self.filled:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        arrays = self._arrays(shard)
        return arrays["counts"][:: self.width].astype(np.int64), np.bincount(
            arrays["codes"]
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of counts for each hash, with zeros for missing hashes."""
        shards = self.shard_of(hashes)
        order = np.argsort(shards, kind="stable")
        result = np.zeros((len(hashes), self.width), np.int64)
        for indices in np.split(order, run_starts(shards[order]))[1:]:
            if (shard := int(shards[indices[0]])) in self.filled:
                arrays = self._arrays(shard)
                positions, found = self._search(arrays, hashes[indices])
                counts = arrays["counts"].reshape(-1, self.width)
                result[indices[found]] = counts.take(
                    arrays["codes"][positions[found]], axis=0
                )
        return result

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes
            if self.whole_hashes
            else (hashes >> (32 - PAGE_BITS)).astype(np.uint32)
        )

    def _search(
        self, arrays: dict, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search for each hash within its page."""
        keys = arrays["keys"]
        query_keys = self._keys(hashes)
        page = (hashes >> (64 - PAGE_BITS)).view(np.int64)
        positions, ends = (arrays["pages"][page + k].astype(np.int64) for k in (0, 1))
        remaining = ends - positions
        for _ in range(int(remaining.max()).bit_length()):
            half = remaining >> 1
            positions += half * (keys.take(positions + half, mode="clip") <= query_keys)
            remaining -= half
        return positions, (positions < ends) & (
            keys.take(positions, mode="clip") == query_keys
        )

    def _arrays(self, shard: int) -> dict:
        if shard in self._mapped:
            return self._mapped[shard]
        arrays = map_arrays(f"{self.folder}/{shard}.arrow")
        max_cached_shards = HELD_BYTES // sum(array.nbytes for array in arrays.values())
        if len(self._mapped) < (
            MAPPED_SHARDS if is_mounted(self.folder) else max_cached_shards
        ):
            self._mapped[shard] = arrays
        return arrays
