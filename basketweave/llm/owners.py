"""Distributed n-gram lookups for models too large to memory-map on every worker.

The corpus is split into slices of token ids, whose n-grams are shuffled to the tasks that own their
shards. Each slice deduplicates its n-grams, so even a frequent one costs at most one lookup per
slice. N-grams are serialized as token ids, which are mostly small and so take fewer bytes than a
hash. An owner task maps only its own shards and returns only counts, in request order.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from basketweave.llm.hash_arrays import HashArrays, hash_columns, downcast
from basketweave.llm.texts import run_starts, text_slices
from basketweave.llm.varints import packed, decode_varints

# `numbers` holds the n-grams' token ids in a request and their counts in a response. The first id
# of each n-gram is delta-encoded against that of the previous n-gram.
MESSAGE_COLUMNS = "slice bigint, n bigint, owner int, numbers binary"


@dataclass(frozen=True)
class ShardOwners:
    """Distributes the shards of `tables` (unigrams, bigrams, etc.) across `count` tasks."""

    tables: Sequence[HashArrays]
    count: int

    def answers(self, slices: DataFrame) -> DataFrame:
        """Return lookup responses for the materialized `slices` (slice, varint-encoded tokens)."""
        requests_df = slices.select("slice", "tokens").mapInArrow(
            self._ask, MESSAGE_COLUMNS
        )
        partitioned_df = requests_df.repartitionById(self.count, "owner")
        return partitioned_df.mapInArrow(self._answer, MESSAGE_COLUMNS)

    def counts(self, tokens: np.ndarray, responses: pa.Table) -> Iterator[np.ndarray]:
        """Decode all of a slice's `responses` into one array per table, with a row per n-gram."""
        responses = responses.sort_by("owner")
        for n, table in enumerate(self.tables, 1):
            decoded = decode_varints(
                responses.filter(pc.field("n") == n)["numbers"].combine_chunks()
            )[0]
            yield decoded.view(np.int64).reshape(-1, table.width)[
                self._distinct(tokens, n)[-1]
            ]

    def _distinct(
        self, tokens: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unique n-grams sorted by (owner, first id), their owners, and inverse indices."""
        ngrams = sliding_window_view(tokens, n)
        hashes, inverse = np.unique(hash_columns(ngrams.T), return_inverse=True)
        unique_indices, rank = np.empty((2, len(hashes)), np.int64)
        unique_indices[inverse] = np.arange(len(ngrams))
        owners = downcast(
            self.tables[n - 1].shard_of(hashes).astype(np.int64) % self.count
        )
        sort_order = np.lexsort([downcast(tokens[unique_indices]), owners])
        rank[sort_order] = np.arange(len(sort_order))
        return ngrams[unique_indices[sort_order]], owners[sort_order], rank[inverse]

    def _question(self, slice_id: int, tokens: np.ndarray, n: int) -> pa.RecordBatch:
        ngrams, owners, _ = self._distinct(tokens, n)
        starts = run_starts(owners)
        previous_ids = np.roll(ngrams[:, 0], 1)
        previous_ids[starts] = 0
        ngrams[:, 0] -= previous_ids
        requests = {
            "slice": np.full(len(starts), slice_id),
            "n": np.full(len(starts), n),
            "owner": owners[starts].astype(np.int32),
            "numbers": packed(ngrams.ravel(), np.append(starts, len(ngrams)) * n),
        }
        return pa.record_batch(requests)

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, slice_id in enumerate(batch["slice"].to_pylist()):
                tokens = decode_varints(batch["tokens"].slice(row, 1))[0]
                for n in range(1, len(self.tables) + 1):
                    yield self._question(slice_id, tokens, n)

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, column="numbers"):
            for n in batch["n"].unique().to_pylist():
                requests = batch.filter(pc.field("n") == n)
                table = self.tables[n - 1]
                ids, bounds = decode_varints(requests["numbers"])
                ngrams, bounds = ids.reshape(-1, n).T, bounds // n
                prefix_sums = np.insert(np.cumsum(ngrams[0]), 0, 0)
                ngrams[0] = prefix_sums[1:] - np.repeat(
                    prefix_sums[bounds[:-1]], np.diff(bounds)
                )
                counts = packed(
                    table.look_up(hash_columns(ngrams)).ravel(), bounds * table.width
                )
                yield requests.drop_columns("numbers").append_column("numbers", counts)
