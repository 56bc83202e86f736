"""Pairwise co-occurrence counts over item sets.

Sets are never exploded into pairs. Each task accumulates its sets into a count matrix and emits
only the non-zero cells, so its shuffle output is bounded by the number of distinct items,
regardless of the number or size of its sets.

A *pair count* table is (lhs, rhs, freq), where null is a wildcard: (a, null) counts the sets that
contain a, and (null, null) counts all sets. These tables can be added and subtracted.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from basketweave.kernels.batches import (
    group_by_size,
    flatten_lists,
    split_batches,
    encode_members,
    list_row_indices,
)
from basketweave.kernels.cooccurrence import (
    PairCounter,
    count_frequent_pairs,
    assign_group_indices,
)
from basketweave.operators.catalog import Catalog
from basketweave.operators.purchases import (
    CATEGORY_LEVELS,
    explode_listings,
    collect_item_sets,
)
from basketweave.runtime.staging import Measured, broadcast_value

# Bytes a task buffers to discover the distinct items or groups when they are not known up front.
BYTES_PER_TALLY = 8 * 1024 * 1024

Tally = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def add_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum pair counts, grouped by `by`, lhs and rhs."""
    return counts.groupBy(*by, "lhs", "rhs").agg(F.sum("freq").alias("freq"))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row, plus a copy with lhs and rhs swapped if they differ."""
    swapped = expr("explode(if(lhs <=> rhs, array(false), array(false, true)))")
    swap_exprs = {
        "lhs": expr("if(_swapped, rhs, lhs)"),
        "rhs": expr("if(_swapped, lhs, rhs)"),
    }
    return (
        pairs.withColumn("_swapped", swapped).withColumns(swap_exprs).drop("_swapped")
    )


def _aggregate_partition_counts(
    item_sets: DataFrame,
    count_partition: Tally,
    item_type: str,
    key_types: dict[str, str],
) -> DataFrame:
    """Run `count_partition` on each partition and sum the counts per pair and `key_types` columns."""
    fields = {**key_types, "lhs": item_type, "rhs": item_type, "freq": "bigint"}
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
    return add_counts(item_sets.mapInArrow(count_partition, schema), list(key_types))


def _count_lists(
    item_sets: DataFrame, array_cols: list[str], by: list[str]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in group_by_size(batches, BYTES_PER_TALLY):
            batch_items = [
                batch[name].flatten().unique() for batch in chunk for name in array_cols
            ]
            items, (keys, indexed_batches) = pa.concat_arrays(
                batch_items
            ).unique().sort(), assign_group_indices(chunk, by)
            counter = PairCounter(items, keys)
            for batch, group_indices in indexed_batches:
                yield from counter.add(
                    group_indices,
                    *(encode_members(batch[name], items) for name in array_cols),
                )
            yield from counter.rest()

    item_type = item_sets.schema[array_cols[0]].dataType.elementType.simpleString()
    return _aggregate_partition_counts(
        item_sets.select(*by, *array_cols),
        count_partition,
        item_type,
        dict(item_sets.select(by).dtypes),
    )


def count_pairs(item_sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count pairs with lhs < rhs in the `items` column, grouped by `by`."""
    return _count_lists(item_sets, ["items"], list(by))


def count_transitions(
    transitions: DataFrame, before_col: str, after_col: str
) -> DataFrame:
    """Count directed pairs from the items in `before_col` to the items in `after_col`."""
    return _count_lists(transitions, [before_col, after_col], [])


def count_pairs_among(
    item_sets: DataFrame, ids: Measured, tolerance: float = 0.0
) -> DataFrame:
    """Return (lhs, rhs, freq) with lhs < rhs, restricted to `items` in the `id` column of `ids`.

    With a non-zero `tolerance`, a task may prune pairs that occur in at most that fraction of its
    sets, so a pair may be undercounted by up to that fraction of all sets.
    """
    if not ids.is_small:
        counts = count_pairs(item_sets)
        for side in ("lhs", "rhs"):
            counts = counts.join(
                ids.frame.selectExpr(f"id AS {side}"), side, "left_semi"
            )
        return counts.select("lhs", "rhs", "freq")
    get_ids = broadcast_value(
        item_sets.sparkSession, ids.select("id").fetch()["id"].combine_chunks().sort()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = get_ids()
        counter = PairCounter(item_ids, {})
        for batch in split_batches(batches):
            group_indices = np.zeros(batch.num_rows, np.int64)
            yield from counter.add(
                group_indices, encode_members(batch["items"], item_ids)
            )
        yield from counter.rest()

    def approx_count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield count_frequent_pairs(
            (batch["items"] for batch in batches), get_ids(), tolerance
        )

    item_type = dict(ids.frame.dtypes)["id"]
    schema = f"lhs {item_type}, rhs {item_type}, freq bigint"
    if tolerance:
        return add_counts(item_sets.mapInArrow(approx_count_partition, schema))
    return add_counts(
        item_sets.select("items").mapInArrow(count_partition, schema)
    ).where("rhs IS NOT NULL")


def _add_level_column(
    counts: Iterator[pa.RecordBatch], level: str
) -> Iterator[pa.RecordBatch]:
    for batch in counts:
        yield batch.add_column(
            batch.column_names.index("lhs"), "level", pa.repeat(level, len(batch))
        )


def count_category_pairs(
    contents: DataFrame,
    catalog: Catalog,
    levels: Sequence[str] = CATEGORY_LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count category pairs, grouped by `level` and `by`, in one pass over the basket contents."""
    by = list(by)
    if catalog.layout is None:
        purchases = catalog.describe(explode_listings(contents), *levels)
        categories = purchases.unpivot(
            ["basket_id", *by], list(levels), "level", "name"
        )
        return count_pairs(
            collect_item_sets(categories, "name", [*by, "level"]), [*by, "level"]
        )
    if not catalog.is_small:
        # Represent each shelf by its first listing so that a basket fits in a single row.
        shelf_purchases = catalog.describe(explode_listings(contents), "first_listing")
        contents = collect_item_sets(
            shelf_purchases, "first_listing", by
        ).withColumnRenamed("items", "listings")
    get_layout = broadcast_value(contents.sparkSession, catalog.layout)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = get_layout()
        sub_batches = split_batches(batches)
        for chunk in (
            group_by_size(sub_batches, BYTES_PER_TALLY) if by else [sub_batches]
        ):
            keys, indexed_batches = assign_group_indices(chunk, by)
            counters = {
                level: PairCounter(layout.categories(level)[0], keys)
                for level in levels
            }
            for batch, group_indices in indexed_batches:
                listings = batch["listings"]
                row_indices = list_row_indices(listings)
                shelves = layout.shelves_of(flatten_lists(listings))
                for level, counter in counters.items():
                    _, category_codes = layout.categories(level)
                    yield from _add_level_column(
                        counter.add(
                            group_indices, (row_indices, category_codes[shelves])
                        ),
                        level,
                    )
            for level, counter in counters.items():
                yield from _add_level_column(counter.rest(), level)

    key_types = {**dict(contents.select(by).dtypes), "level": "string"}
    return _aggregate_partition_counts(
        contents.select(*by, "listings"), count_partition, "string", key_types
    )
