"""Benchmark contamination detection in training documents, using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. The benchmark is streamed
from the shared directory in blocks, so neither side is shuffled or broadcast.

A word is a run of digits, letters (A-Z lower-cased) and non-ASCII characters. A null or empty text
has no words. Each document row is evaluated independently, including rows with duplicate or null
ids. An item with a null id still marks words as hits, but is omitted from `item_ids`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from basketweave.llm.rows import select_id_and_text, text_or_empty
from basketweave.llm.shared_files import read_parquet_batches
from basketweave.llm.suffix_array import SuffixArray
from basketweave.llm.texts import (
    Words,
    lengths_to_bounds,
    filter_by_text,
    map_texts,
    concat_ranges,
    text_slices,
    build_translation_table,
)
from basketweave.runtime.staging import new_staging_path

SPLIT_AT_PUNCTUATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

SHARD_BYTES = 4 << 20
ITEMS_PER_BLOCK = 4096

NOT_IN_SHARD = -1

OVERLAP_COLUMNS = (
    "n_words bigint, n_hit bigint, item_ids array<string>, longest_run bigint, "
    "hit_spans array<struct<start: bigint, end: bigint>>, contaminated boolean"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated.

    A window is an n-gram of `window` words from a benchmark item, or the whole item if it is
    shorter. A document word is a hit if it falls within an occurrence of a window. A document is
    contaminated if it averages at least one hit per `words_per_hit` words.
    """

    window: int = 13
    words_per_hit: int = 20


def _insert_end_markers(
    numbers: np.ndarray, counts: np.ndarray, end_markers: np.ndarray | int
) -> np.ndarray:
    return np.insert(numbers.astype(np.int64), np.cumsum(counts), end_markers)


@dataclass(frozen=True)
class _SuffixMatches:
    """The item, start offset and longest match in a shard for each suffix in a block of items."""

    words: np.ndarray
    item_words: np.ndarray
    item: np.ndarray
    start: np.ndarray
    longest: np.ndarray
    location: np.ndarray


class _ShardIndex:
    """A suffix array over a shard of documents, each followed by a unique end marker."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts, SPLIT_AT_PUNCTUATION)
        self.vocabulary, word_ids = words.coded()
        end_markers = len(self.vocabulary) + np.arange(len(texts))
        self.suffixes = SuffixArray.build(
            _insert_end_markers(word_ids, words.counts, end_markers)
        )
        self.counts = words.counts
        self.bounds = lengths_to_bounds(words.counts + 1)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def search(self, items: pa.Array) -> _SuffixMatches:
        words = Words.of(items, SPLIT_AT_PUNCTUATION)
        word_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(NOT_IN_SHARD)
            .to_numpy()
        )
        query = _insert_end_markers(word_ids, words.counts, NOT_IN_SHARD)
        item = np.repeat(np.arange(len(items)), words.counts + 1)
        start = np.arange(len(query)) - lengths_to_bounds(words.counts + 1)[item]
        longest, location = self.suffixes.longest_matches(query)
        return _SuffixMatches(query, words.counts[item], item, start, longest, location)

    def windows(
        self, matches: _SuffixMatches, window: int
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the positions, widths and distinct (row, item) pairs of all window occurrences.

        Windows are deduplicated within and across items, so each is looked up only once.
        """
        width = np.minimum(matches.item_words, window)
        starts = np.flatnonzero((matches.longest >= width) & (width > 0))
        suffix_ranges = np.stack(
            [*self.suffixes.occurrences(matches.words, starts, width[starts])]
        )
        distinct = np.unique(
            np.vstack([suffix_ranges, width[starts]]), axis=1, return_inverse=True
        )
        (first, last, width), inverse = distinct
        positions = self.suffixes.order[concat_ranges(first, last - first)]
        window_ids = np.repeat(np.arange(len(first)), last - first)
        window_rows = _distinct(
            pa.table({"window": window_ids, "row": self.row_at(positions)})
        )
        window_items = _distinct(
            pa.table({"window": inverse.ravel(), "item": matches.item[starts]})
        )
        pairs = window_rows.join(
            window_items, "window", join_type="inner", use_threads=False
        )
        return positions, width[window_ids], _distinct(pairs.select(["row", "item"]))


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _stage_benchmark_items(
    benchmark: DataFrame,
) -> Callable[[], Iterator[pa.RecordBatch]]:
    staging_path = new_staging_path(benchmark.sparkSession, "benchmark")
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    items.distinct().hint("rebalance").write.parquet(staging_path)
    return lambda: read_parquet_batches(staging_path, ITEMS_PER_BLOCK)


def _compute_shard_overlaps(
    texts: pa.Array, blocks: Iterator[pa.RecordBatch], rule: ContaminationRule
) -> list:
    """Compute the `OVERLAP_COLUMNS` for one shard."""
    shard = _ShardIndex(texts)
    hit_ends = np.zeros(shard.bounds[-1], np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for block in blocks:
        positions, widths, pairs = shard.windows(
            shard.search(block["text"]), rule.window
        )
        np.maximum.at(hit_ends, positions, positions + widths)
        matched_ids = block["item_id"].take(pairs["item"]).to_pylist()
        for row, item_id in zip(pairs["row"].to_pylist(), matched_ids):
            item_ids[row].add(item_id)

    is_hit = np.maximum.accumulate(hit_ends) > np.arange(len(hit_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    rows = shard.row_at(starts)
    n_hit, longest_run = np.zeros((2, len(texts)), np.int64)
    np.add.at(n_hit, rows, ends - starts)
    np.maximum.at(longest_run, rows, ends - starts)
    doc_offsets = shard.bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return [
        shard.counts,
        n_hit,
        pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())),
        longest_run,
        pa.ListArray.from_arrays(span_offsets, spans),
        (n_hit > 0) & (n_hit * rule.words_per_hit >= shard.counts),
    ]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute each document's overlap with `benchmark` (item_id, text).

    `item_ids` lists the items with a window in the document, sorted as strings. `hit_spans` holds
    the runs of hit words as zero-based, end-exclusive ranges, and `longest_run` is the length of
    the longest. Memory permitting, shards should be several times the size of the benchmark.
    """
    read_blocks = _stage_benchmark_items(benchmark)
    return map_texts(
        docs,
        lambda texts: _compute_shard_overlaps(texts, read_blocks(), rule),
        OVERLAP_COLUMNS,
        shard_bytes,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `benchmark_overlap` would flag as contaminated."""
    read_blocks = _stage_benchmark_items(benchmark)
    return filter_by_text(
        docs,
        lambda texts: ~_compute_shard_overlaps(texts, read_blocks(), rule)[-1],
        shard_bytes,
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find the longest exact match in `docs` for each suffix of each benchmark item.

    Returns (item_id, item_word, length, doc_id, doc_word), where the `length` words starting at
    `item_word` in the item also start at `doc_word` in the document. If several matches tie, only
    one is returned. Words that appear in no document produce no row.
    """
    read_blocks = _stage_benchmark_items(benchmark)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_docs in text_slices(batches, shard_bytes):
            shard = _ShardIndex(shard_docs["text"])
            for block in read_blocks():
                matches = shard.search(block["text"])
                row = shard.row_at(matches.location)
                columns = {
                    "item_id": block["item_id"].take(matches.item),
                    "item_word": matches.start,
                    "length": matches.longest,
                    "doc_id": shard_docs["doc_id"].take(row),
                    "doc_word": matches.location - shard.bounds[row],
                }
                yield pa.record_batch(columns).filter(matches.longest > 0)

    schema = "item_id string, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
    return (
        select_id_and_text(docs)
        .mapInArrow(search_partition, schema)
        .groupBy("item_id", "item_word")
        .agg(F.max(struct("length", "doc_id", "doc_word")).alias("best"))
        .select("item_id", "item_word", "best.*")
    )
