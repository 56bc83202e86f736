"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the prefix of a text's hash key to a bucket, and each bucket is a folder of
Parquet pages with one entry per distinct text. An insert first splits the buckets that would
overflow, doubling the directory as needed. Each reduce task then receives the rows in its key
range, reads its buckets' existing pages, and resolves hash collisions by chaining entries and
comparing their bytes. The same merge runs map-side before the shuffle to limit skew: even a text
that makes up a third of the corpus is shuffled only once per batch.

Texts are compared byte for byte, with null treated as empty. Among duplicates, the row with the
largest `doc_id` is kept. Null ids rank lowest, and ties are broken by row content so that exactly
one row is kept.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from basketweave.kernels.batches import group_by_size
from basketweave.llm.rows import (
    row_key_without_text,
    join_groups,
    rename_by_position,
    get_column_index,
    text_or_empty,
)
from basketweave.llm.shared_files import (
    map_arrays,
    read_parquet_batches,
    qualify_path,
    save_arrays,
)
from basketweave.llm.texts import lengths_to_bounds, run_starts
from basketweave.runtime.files import list_folder
from basketweave.runtime.staging import materialize, new_staging_path, written

BUCKET_BYTES = 16 << 20

# A directory has at most 2^24 one-byte slots. Buckets at that depth grow instead of splitting.
MAX_DEPTH = 24

ENTRY_OVERHEAD_BYTES = 128
MIN_ENTRIES_PER_BUCKET = 8
PAGE_BATCH_ROWS = 1024


@dataclass(frozen=True)
class Directory:
    """Extendible hashing directory that maps each key prefix to its bucket's local depth.

    A bucket id is a 1 bit followed by its keys' common prefix, so b splits into 2b and 2b + 1.
    """

    depths: np.ndarray

    @property
    def depth(self) -> int:
        """Global depth: the number of prefix bits used to index the directory."""
        return len(self.depths).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each 64-bit key."""
        prefixes = (keys.view(np.uint64) >> (64 - MAX_DEPTH)).astype(np.int32)
        depths = self.depths[prefixes >> (MAX_DEPTH - self.depth)]
        return (prefixes | 1 << MAX_DEPTH) >> (MAX_DEPTH - depths)

    def split(self, loads: np.ndarray, capacity: int) -> tuple["Directory", bool]:
        """Split buckets that exceed `capacity`, given the `loads` of equal-width key ranges.

        A bucket covering a single range is not split further. Returns the new directory and
        whether all buckets are now within capacity.
        """
        depths = self.depths
        cumulative_loads = lengths_to_bounds(loads)
        while True:
            width = len(loads) >> depths.astype(np.int64)
            start = np.arange(0, len(loads), len(loads) // len(depths)) // width * width
            over_capacity = (
                cumulative_loads[start + width] - cumulative_loads[start] > capacity
            )
            should_split = over_capacity & (width > 1)
            if not should_split.any():
                return Directory(depths), not over_capacity.any()
            depths = depths + should_split
            if 1 << int(depths.max()) > len(depths):
                depths = np.repeat(depths, 2)


@dataclass(frozen=True)
class _ColumnLayout:
    """Positional names of the id and text columns in stored rows."""

    doc_id: str
    text: str

    def merge(self, entries: pa.Table) -> pa.Table:
        """Deduplicate entries by text, keeping the top-ranked row and summing `copies`."""
        keys = entries["key"].to_pylist()
        texts = entries[self.text].fill_null("")
        copies = entries["copies"].to_numpy().copy()
        sort_order = pc.sort_indices(
            entries, [(self.doc_id, "descending"), ("tie", "descending")]
        )
        chains, kept_rows = defaultdict(list), []
        for row in sort_order.to_pylist():
            for kept_row in chains[keys[row]]:
                if texts[kept_row].equals(texts[row]):
                    copies[kept_row] += copies[row]
                    break
            else:
                chains[keys[row]].append(row)
                kept_rows.append(row)
        with_counts = entries.set_column(
            entries.column_names.index("copies"), "copies", [copies]
        )
        return with_counts.take(np.sort(np.array(kept_rows, np.int64)))


@dataclass(frozen=True)
class _Version:
    """Snapshot of the index after an insert: its folder, directory and non-empty buckets."""

    folder: str
    directory: Directory
    filled: np.ndarray
    columns: list[str]

    @classmethod
    def read(cls, folder: str) -> "_Version":
        arrays = map_arrays(f"{folder}/directory.arrow")
        columns = arrays["columns"].tobytes().decode().split("\0")
        return cls(folder, Directory(arrays["depths"]), arrays["filled"], columns)

    def write(self) -> None:
        columns = np.frombuffer("\0".join(self.columns).encode(), np.uint8)
        depths = self.directory.depths
        save_arrays(
            f"{self.folder}/directory.arrow",
            depths=depths,
            filled=self.filled,
            columns=columns,
        )

    def entries_for(
        self, bucket: int, directory: Directory
    ) -> Iterator[pa.RecordBatch]:
        """Yield the stored entries that map to `bucket` in a newer `directory`."""
        for ancestor in (bucket >> splits for splits in range(bucket.bit_length())):
            position = np.searchsorted(self.filled, ancestor)
            if ancestor in self.filled[position : position + 1]:
                bucket_path = f"{self.folder}/pages/bucket={ancestor}"
                for batch in read_parquet_batches(bucket_path, PAGE_BATCH_ROWS):
                    yield batch.filter(
                        directory.buckets_of(batch["key"].to_numpy()) == bucket
                    )


class HashIndex:
    """Index of the distinct texts of all inserted documents, stored under `folder`.

    Each insert writes a new version, which is committed once its directory file exists, so an
    interrupted insert is safe to retry. A folder supports one writer at a time and must always use
    the same columns and `key_bits`. Fewer key bits only lengthen the collision chains.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 64,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.bucket_bytes = bucket_bytes
        self.key_bits = key_bits

    def insert(self, docs: DataFrame) -> "HashIndex":
        """Insert the rows of `docs`. Only new rows are shuffled, not existing index entries."""
        version_paths = self._versions()
        previous = _Version.read(version_paths[-1]) if version_paths else None
        if previous and previous.columns != docs.columns:
            raise ValueError(
                f"The index holds the columns {previous.columns}, not {docs.columns}."
            )
        folder = f"{self.folder}/version-{len(list_folder(self.spark, self.folder)):06}"
        layout = _ColumnLayout(
            f"_{get_column_index(docs, 'doc_id')}", f"_{get_column_index(docs, 'text')}"
        )
        rows = rename_by_position(docs)
        text = text_or_empty(layout.text)
        key = xxhash64(text).bitwiseAND(-1 << (64 - self.key_bits)).alias("key")

        rows.select(
            col(layout.doc_id).cast("long").alias("doc_id"),
            key,
            octet_length(text).alias("size"),
            _digest(text).alias("digest"),
            xxhash64(lit(len(version_paths)), monotonically_increasing_id()).alias(
                "serial"
            ),
        ).write.parquet(f"{folder}/members")
        directory, filled, num_partitions = self._plan(
            [*version_paths, folder], previous
        )

        tiebreaker = xxhash64(row_key_without_text(rows, layout.text)).alias("tie")
        entries = rows.select("*", key, tiebreaker, lit(1).cast("long").alias("copies"))
        pages = _merge_in_owners(
            entries, layout, directory, filled, num_partitions, previous
        )
        digest = when(col("copies") > 1, _digest(text))
        writer = pages.withColumn("digest", digest).write.partitionBy("bucket")
        writer.parquet(f"{folder}/pages", compression="zstd")
        if not len(filled):
            pages.withColumn("digest", digest).write.mode("append").parquet(
                f"{folder}/pages"
            )
        _Version(folder, directory, filled, docs.columns).write()
        return self

    def documents(self) -> DataFrame:
        """Return the row kept for each distinct text, with all its original columns."""
        latest = self._last()
        pages = self.spark.read.parquet(f"{latest.folder}/pages")
        return pages.select(*pages.columns[: len(latest.columns)]).toDF(*latest.columns)

    def groups(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, digest) for every inserted row.

        `digest` is the SHA-256 of the text and is the join key between a row and its index entry.
        """
        latest = self._last()
        members = self._members(self._versions())
        keep_id = col(
            f"_{[name.lower() for name in latest.columns].index('doc_id')}"
        ).cast("long")
        pages = self.spark.read.parquet(f"{latest.folder}/pages")
        duplicates = pages.where("copies > 1").select(
            "digest", "copies", keep_id.alias("keep_id")
        )
        min_serials = members.groupBy(col("digest").alias("of"), "doc_id").agg(
            F.min("serial")
        )
        kept_rows = duplicates.join(
            min_serials, expr("of = digest AND doc_id <=> keep_id")
        )
        kept_rows = written(
            kept_rows.drop("of", "doc_id").toDF(*duplicates.columns, "keep_serial")
        )
        return join_groups(members, kept_rows, "digest", members.count()).selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(copies, 1L) AS group_size",
            "coalesce(serial = keep_serial, true) AS kept",
            "digest",
        )

    @property
    def directory(self) -> Directory:
        """The directory of the latest committed version."""
        return self._last().directory

    def _versions(self) -> list[str]:
        paths = (
            f"{self.folder}/{name}" for name in list_folder(self.spark, self.folder)
        )
        return [
            path for path in paths if "directory.arrow" in list_folder(self.spark, path)
        ]

    def _last(self) -> _Version:
        if not (version_paths := self._versions()):
            raise ValueError(f"Nothing has been inserted into {self.folder}.")
        return _Version.read(version_paths[-1])

    def _members(self, version_paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{path}/members" for path in version_paths))

    def _plan(
        self, version_paths: list[str], previous: _Version | None
    ) -> tuple[Directory, np.ndarray, int]:
        """Return a directory sized for all members, its non-empty buckets and a partition count."""
        size = least(
            col("size").cast("long") + ENTRY_OVERHEAD_BYTES,
            lit(self.bucket_bytes // MIN_ENTRIES_PER_BUCKET),
        )
        distinct = self._members(version_paths).select("key", "size").distinct()
        sizes = materialize(
            distinct.withColumn("size", size), written, size=F.sum("size")
        )
        # Use a power of two so that partition key ranges align with bucket boundaries.
        num_partitions = (
            1 << ((sizes.totals["size"] or 0) // self.bucket_bytes).bit_length()
        )
        directory = previous.directory if previous else Directory(np.zeros(1, np.uint8))
        max_bits = min(MAX_DEPTH, self.key_bits)
        bits = max(directory.depth, num_partitions.bit_length())
        done = False
        while not done:
            bits = min(bits + 2, max_bits)
            key_range = shiftrightunsigned("key", 64 - bits).alias("range")
            range_sizes = sizes.frame.groupBy(key_range).sum("size").toArrow()
            ranges = range_sizes[0].to_numpy()
            loads = np.zeros(1 << bits, np.int64)
            loads[ranges] = range_sizes[1].to_numpy()
            directory, done = directory.split(loads, self.bucket_bytes)
            done |= bits == max_bits
        return (
            directory,
            np.unique(directory.buckets_of(ranges << (64 - bits))),
            num_partitions,
        )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _merge_in_owners(
    entries: DataFrame,
    layout: _ColumnLayout,
    directory: Directory,
    filled: np.ndarray,
    num_partitions: int,
    previous: _Version | None,
) -> DataFrame:
    """Merge `entries` with the `previous` version's and return the result with bucket ids."""
    spark = entries.sparkSession
    columns = entries.columns
    schema = StructType(list(entries.schema.toNullable())).add("bucket", "integer")

    def assign_buckets(merged: pa.Table) -> list[pa.RecordBatch]:
        buckets = directory.buckets_of(merged["key"].to_numpy())
        return merged.append_column("bucket", [buckets]).to_batches(PAGE_BATCH_ROWS)

    def combine_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from assign_buckets(layout.merge(pa.table(batch)))

    def split_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            starts = run_starts(buckets).tolist()
            for start, end in zip(starts, [*starts[1:], len(buckets)]):
                yield int(buckets[start]), batch.slice(start, end - start).select(
                    columns
                )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, bucket_batches in groupby(split_by_bucket(batches), itemgetter(0)):
            incoming = (
                batch.filter(batch["key"].is_valid()) for _, batch in bucket_batches
            )
            page = layout.merge(pa.table(next(incoming)))
            existing = previous.entries_for(bucket, directory) if previous else ()
            for chunk in group_by_size(chain(incoming, existing), BUCKET_BYTES):
                aligned = [batch.select(columns).cast(page.schema) for batch in chunk]
                page = layout.merge(
                    pa.Table.from_batches([*page.to_batches(), *aligned])
                )
            yield from assign_buckets(page)

    bucketed = entries.mapInArrow(combine_map_side, schema)
    if previous:
        # Add a null-key sentinel row per bucket so buckets with no new entries are carried over.
        sentinels = spark.createDataFrame(pa.table({"bucket": filled}))
        bucketed = bucketed.unionByName(sentinels, allowMissingColumns=True)
    leading_bit = "shiftleft(1L, length(bin(bucket)) - 1)"
    partition_id = expr(
        f"int((bucket - {leading_bit}) * {num_partitions} DIV {leading_bit})"
    )
    shuffled = bucketed.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("bucket")
    return shuffled.mapInArrow(merge_partition, schema)


def _build_hash_index(docs: DataFrame) -> HashIndex:
    spark = docs.sparkSession
    return HashIndex(spark, new_staging_path(spark, "text-index")).insert(docs)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return `HashIndex.groups` for a new index built from `docs`."""
    return _build_hash_index(docs).groups()


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row per distinct text."""
    return _build_hash_index(docs).documents()
