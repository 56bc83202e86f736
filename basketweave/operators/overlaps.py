"""Item-item nearest neighbours by cosine similarity of owner sets, such as products by buyers.

Owners are distributed across partitions of equal workload, and each partition computes sparse
co-occurrence rows for its items. An item's partial rows, one per partition, are then summed and
pruned to the entries that can still reach the top k.

A shared store card covers nearly the whole catalog and would make the matrix dense, so the largest
sets are never expanded into pairs. Each is instead assigned one bit in a per-item bitmask. The
number of these owners that two items share is the popcount of the AND of their masks.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    expr,
    lit,
    size,
    xxhash64,
)

from basketweave.functions.scores import SCORE_SCALE, descending_score_key
from basketweave.kernels.batches import group_by_size, flatten_lists, list_row_indices
from basketweave.kernels.overlaps import (
    sum_sparse_rows,
    top_k_mask,
    count_overlaps_by_item,
    pack_row,
    unpack_row,
)
from basketweave.operators.ordering import top_k
from basketweave.operators.pair_graph import with_node_attributes
from basketweave.runtime.staging import Measured, materialize, broadcast_value

MASK_BITS = 63
BYTES_PER_COUNT = 64 * 1024 * 1024
ROWS_PER_BATCH = 256


def _build_masked_nodes(
    sets: DataFrame, item_names: Measured, masked_owners: list, min_shared: int
) -> Measured:
    """Return (id, item, freq, mask), where `mask` encodes which `masked_owners` own the item."""
    position = (
        array_position(lit(masked_owners), col("owner")) if masked_owners else lit(0)
    )
    item_bits = sets.withColumn("place", position).selectExpr(
        "explode(items) AS id",
        "if(place > 0, shiftleft(1L, int(place) - 1), 0L) AS bit",
    )
    counts = item_bits.groupBy("id").agg(
        expr("count(*) AS freq"), expr("bit_or(bit) AS mask")
    )
    return materialize(
        counts.where(f"freq >= {min_shared}").join(item_names.lookup, "id")
    )


def _count_partial_overlaps(
    sets: DataFrame, pairs_per_task: int
) -> tuple[DataFrame, int]:
    """Return per-partition overlap counts as (lhs, row), and the number of partitions.

    Large sets are sharded across several partitions.
    """
    num_pairs = sets.selectExpr("zeroifnull(sum(pow(size(items), 2)))").first()[0]
    # More partitions mean more partial rows to merge, so only use idle cores while each partition
    # still gets at least 1/16 of `pairs_per_task`.
    parallelism = min(
        sets.sparkSession.sparkContext.defaultParallelism,
        16 * num_pairs / pairs_per_task,
    )
    num_partitions = max(1, math.ceil(max(num_pairs / pairs_per_task, parallelism)))

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, group_by_size(batches, BYTES_PER_COUNT)):
            items, row_indices = batch["items"], list_row_indices(batch["items"])
            num_shards, shard = (
                batch[name].to_numpy()[row_indices] for name in ("shares", "share")
            )
            in_shard = flatten_lists(items) % num_shards == shard
            for rows in batched(
                count_overlaps_by_item(items, in_shard), ROWS_PER_BATCH
            ):
                lhs, sparse_rows = zip(*rows)
                yield pa.record_batch(
                    {"lhs": lhs, "row": list(map(pack_row, sparse_rows))}
                )

    sharded = (
        sets.selectExpr(
            "*", f"ceil(8 * pow(size(items), 2) / {pairs_per_task}) AS shares"
        )
        .selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
        .repartition(num_partitions, "owner", "share")
    )
    return sharded.mapInArrow(count_overlaps, "lhs bigint, row binary"), num_partitions


def _sum_partial_overlaps(
    partial_counts: DataFrame, nodes: pa.Table | None, k: int, min_shared: int
) -> DataFrame:
    """Sum partial counts into (lhs, rhs, freq), where `freq` excludes masked owners.

    If `nodes` is given, keep only the entries that can reach the top `k`.
    """
    get_nodes = broadcast_value(
        partial_counts.sparkSession, nodes and nodes.sort_by("id")
    )

    def prune_to_top_k(
        rows: Iterator[tuple], node_table: pa.Table
    ) -> Iterator[tuple[int, np.ndarray]]:
        ids, freq, masks = (
            node_table[name].to_numpy() for name in ("id", "freq", "mask")
        )
        norms = np.sqrt(freq)

        @lru_cache(maxsize=1024)
        def get_mask_candidates(mask: int) -> np.ndarray:
            """Return top-k candidates from masked owners alone, including ties after rounding."""
            shared = np.bitwise_count(masks & mask)
            eligible = np.flatnonzero(shared >= min_shared)
            scores = shared[eligible] / norms[eligible]
            cutoff = np.sort(scores)[-k - 1 :].min(initial=np.inf)
            return eligible[scores >= cutoff - norms.max() / SCORE_SCALE]

        for lhs, row in rows:
            indices = np.searchsorted(ids, row[0])
            is_node = ids.take(indices, mode="clip") == row[0]
            if not (is_node & (row[0] == lhs)).any():
                continue
            lhs_idx = np.searchsorted(ids, lhs)
            row = np.stack([indices, row[1]])[:, is_node]
            if np.bitwise_count(masks[lhs_idx]) >= min_shared:
                row = sum_sparse_rows(
                    [row, get_mask_candidates(masks[lhs_idx]) * [[1], [0]]]
                )
            shared = row[1] + np.bitwise_count(masks[row[0]] & masks[lhs_idx])
            eligible = (shared >= min_shared) & (row[0] != lhs_idx)
            scores = shared[eligible] / np.sqrt(
                float(freq[lhs_idx]) * freq[row[0, eligible]]
            )
            indices, counts = row[:, eligible][:, top_k_mask(scores, k)]
            yield lhs, np.stack([ids[indices], counts])

    def merge_partial_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        rows = (
            (lhs, sum_sparse_rows(unpack_row(packed) for _, packed in group))
            for lhs, group in groupby(records, itemgetter(0))
        )
        node_table = get_nodes()
        for chunk in batched(
            prune_to_top_k(rows, node_table) if node_table else rows, ROWS_PER_BATCH
        ):
            lhs = np.repeat(
                [item for item, _ in chunk], [row.shape[1] for _, row in chunk]
            )
            rhs, freq = np.hstack([row for _, row in chunk])
            yield pa.record_batch({"lhs": lhs, "rhs": rhs, "freq": freq})

    return partial_counts.mapInArrow(
        merge_partial_rows, "lhs bigint, rhs bigint, freq bigint"
    )


def find_neighbours_by_overlap(
    owner_items: DataFrame,
    item_names: Measured,
    k: int,
    min_shared: int,
    pairs_per_task: int = 1 << 28,
    longest_paired: int = 1024,
) -> DataFrame:
    """Return each item's `k` nearest neighbours as (item, rank, neighbour, shared, similarity).

    `owner_items` has columns (owner, id) and `item_names` has (id, item). `pairs_per_task` and
    `longest_paired` only tune how the work is distributed and do not affect the result.
    """
    min_shared = max(min_shared, 1)
    deduped = owner_items.toDF("owner", "id").dropna().distinct()
    sets = materialize(
        deduped.groupBy("owner").agg(collect_list("id").alias("items"))
    ).frame
    large_sets = sets.where(size("items") > longest_paired).orderBy(
        -size("items"), "owner"
    )
    masked_owners = [
        row.owner for row in large_sets.select("owner").limit(MASK_BITS).collect()
    ]
    nodes = _build_masked_nodes(sets, item_names, masked_owners, min_shared)
    if not nodes.is_small and len(masked_owners) >= min_shared:
        # The masks cannot be broadcast, so every qualifying pair needs at least one unmasked owner.
        masked_owners = masked_owners[: min_shared - 1]
        nodes = _build_masked_nodes(sets, item_names, masked_owners, min_shared)

    # Singleton sets ensure that an item gets a row even if all of its owners are masked.
    singletons = nodes.frame.where(f"bit_count(mask) >= {min_shared}").selectExpr(
        "id", "array(id)"
    )
    unmasked_sets = sets.where(~col("owner").isin(masked_owners)).withColumn(
        "owner", xxhash64("owner")
    )
    partial_counts, num_partitions = _count_partial_overlaps(
        unmasked_sets.union(singletons), pairs_per_task
    )
    sorted_counts = partial_counts.repartition(
        2 * num_partitions, "lhs"
    ).sortWithinPartitions("lhs")
    node_table = nodes.select("id", "freq", "mask").fetch() if nodes.is_small else None
    overlaps = _sum_partial_overlaps(sorted_counts, node_table, k, min_shared).where(
        "lhs != rhs"
    )
    scored = with_node_attributes(overlaps, nodes).selectExpr(
        "lhs_item AS item",
        "rhs_item AS neighbour",
        "freq + bit_count(lhs_mask & rhs_mask) AS shared",
        "shared / sqrt(double(lhs_freq) * rhs_freq) AS similarity",
    )
    order_by = [descending_score_key("similarity"), "neighbour"]
    nearest = top_k(scored.where(f"shared >= {min_shared}"), ["item"], order_by, k)
    return nearest.select("item", "rank", "neighbour", "shared", "similarity")
