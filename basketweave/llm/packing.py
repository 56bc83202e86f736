"""Pack tokenized documents into training sequences with hierarchical best-fit bin packing.

Pieces are partitioned into fixed-size groups, and each group is packed by best-fit decreasing.
Nearly full sequences are finalized. The rest become the items of the next level, in fewer groups,
until one group remains or merging saves too little. No task ever holds more than one group.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketweave.llm.rows import (
    rename_by_position,
    select_id_and_text,
    get_column_index,
)
from basketweave.llm.texts import (
    lengths_to_bounds,
    from_bytes,
    concat_ranges,
    text_slices,
)
from basketweave.llm.tokens import Encoder
from basketweave.runtime.staging import Measured, materialize, written

ID_BYTES = 4
TOKENIZE_BATCH_BYTES = 6 << 20
PIECES_PER_BATCH = 2048
GROUP_BYTES = 64 << 20

# If the group count cannot shrink, continue only if the level cut the item count by this fraction.
MIN_SAVING_RATIO = 0.001


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacity in tokens, the nearly-full threshold, and the shape of the merge tree."""

    capacity: int = 1024
    nearly_full: float = 0.98
    group_pieces: int = 32_768
    fan_in: int = 16


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into (doc_id, piece, start, length, ids).

    Only documents longer than `capacity` are split; the first piece holds the remainder and the
    rest are full. `start` is the piece's token offset in its document. `ids` holds little-endian
    unsigned 32-bit integers. A null or empty text yields only `end_id`, and duplicate rows are
    processed independently.
    """
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for rows in text_slices(batches, TOKENIZE_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_config)
            ids, bounds = encoder.encode(rows["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            counts = -(-doc_lengths // capacity)
            row = np.repeat(np.arange(len(counts)), counts)
            piece = concat_ranges(0 * counts, counts)
            end = doc_lengths[row] - (counts[row] - 1 - piece) * capacity
            length = np.minimum(end, capacity)
            id_bytes = from_bytes(
                ids.astype("<u4", copy=False), lengths_to_bounds(length) * ID_BYTES
            )
            pieces = {
                "doc_id": rows["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": id_bytes.cast(pa.binary()),
            }
            yield from pa.table(pieces).to_batches(PIECES_PER_BATCH)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_partition, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items by best-fit decreasing: largest first, each into the fullest bin it fits in.

    For each item, return the index of its bin's first item and its own offset within the bin.
    """
    bin_ids = list(range(len(sizes)))
    offsets = [0] * len(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        free_space = capacity
        index = bisect.bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            bin_ids[item], offsets[item] = (
                bins_by_free_space[free_space].pop(),
                capacity - free_space,
            )
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_ids[item])
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def _merge_sequences(
    sequence_ids: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, capacity: int
) -> tuple:
    """Bin-pack whole sequences; return each piece's new sequence id, offset and sequence length."""
    unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
    sizes = np.bincount(inverse, lengths).astype(np.int64)
    bin_ids, bin_offsets = best_fit(sizes, capacity)
    fills = np.bincount(bin_ids, sizes).astype(np.int64)
    return (
        unique_ids[bin_ids][inverse],
        offsets + bin_offsets[inverse],
        fills[bin_ids][inverse],
    )


def _merge_level(
    items_df: DataFrame, length_col: str, num_groups: int, settings: PackingSettings
) -> Measured:
    """Hash-partition whole sequences into `num_groups` and merge each group by best fit.

    Sequences over half full cannot be merged with each other, so the pieces of underfilled ones are
    repacked if that reduces the sequence count. A sequence's id is the `serial` of one of its pieces.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        pieces = pa.Table.from_batches(buffered_batches)
        capacity = settings.capacity
        sequence_ids, offsets, lengths, piece_ids = (
            pieces[name].to_numpy()
            for name in ("sequence_id", "offset", length_col, "serial")
        )
        sequence_ids, offsets, fills = _merge_sequences(
            sequence_ids, offsets, lengths, capacity
        )
        underfilled = fills < settings.nearly_full * capacity
        repacked = _merge_sequences(
            piece_ids[underfilled],
            0 * offsets[underfilled],
            lengths[underfilled],
            capacity,
        )
        if len(np.unique(repacked[0])) < len(np.unique(sequence_ids[underfilled])):
            sequence_ids[underfilled], offsets[underfilled], fills[underfilled] = (
                repacked
            )
        layout = {"sequence_id": sequence_ids, "offset": offsets, "fill": fills}
        yield from pa.table(
            dict(zip(pieces.column_names, pieces.columns)) | layout
        ).to_batches()

    group_id = pmod(
        xxhash64(lit(num_groups), "sequence_id", "fill"), lit(num_groups)
    ).cast("int")
    is_open = col("fill") < settings.nearly_full * settings.capacity
    is_first = col("offset") == 0
    return materialize(
        items_df.repartitionById(num_groups, group_id).mapInArrow(
            merge_partition, items_df.schema
        ),
        written,
        sequences=count_if(is_first),
        open_sequences=count_if(is_open & is_first),
        open_pieces=count_if(is_open),
        room=F.sum(
            when(is_open & is_first, settings.capacity - col("fill")).otherwise(0)
        ),
    )


def pack(pieces: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, replacing any columns with those names.

    Each `length` must be between 1 and the capacity. Pieces in a sequence are contiguous. All
    columns are shuffled with the pieces, so drop `ids` if only the layout is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length_col = f"_{get_column_index(pieces, 'length')}"
    initial_layout = {
        "sequence_id": col("serial"),
        "offset": lit(0).cast("long"),
        "fill": col(length_col).cast("long"),
    }
    valid_count = count_if(col(length_col).between(1, settings.capacity))
    indexed_df = rename_by_position(pieces).withColumn(
        "serial", monotonically_increasing_id()
    )
    initial = materialize(
        indexed_df.withColumns(initial_layout), written, fitting=valid_count
    )
    if initial.totals["fitting"] < initial.rows:
        raise ValueError(f"Every piece must have 1 to {settings.capacity} tokens.")
    max_pieces_by_bytes = GROUP_BYTES * initial.rows // max(initial.size_bytes, 1)
    group_size = max(1, min(settings.group_pieces, max_pieces_by_bytes))

    is_open = col("fill") < settings.nearly_full * settings.capacity
    finalized_dfs = []
    items_df = initial.frame
    item_count = initial.rows
    num_groups = max(1, math.ceil(initial.rows / group_size))
    while True:
        level = _merge_level(items_df, length_col, num_groups, settings)
        totals = level.totals
        min_groups = min(
            totals["open_pieces"] / group_size,
            totals["open_sequences"] / settings.fan_in,
        )
        num_parents = math.ceil(max(num_groups / settings.fan_in, min_groups))
        improved = item_count - totals["sequences"] > MIN_SAVING_RATIO * item_count
        if (
            num_groups == 1
            or totals["room"] < settings.capacity
            or not (improved or num_parents < num_groups)
        ):
            break
        finalized_dfs.append(level.frame.where(~is_open))
        items_df = level.frame.where(is_open)
        item_count = totals["open_sequences"]
        num_groups = num_parents
    packed_df = reduce(DataFrame.union, finalized_dfs, level.frame).drop(
        "fill", "serial"
    )
    return packed_df.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into (sequence_id, ids, doc_ids, lengths) rows."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    grouped_df = packed_df.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
