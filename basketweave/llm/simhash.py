"""Near-duplicate detection using SimHash fingerprints and exact, tiled Hamming comparisons.

Texts are scanned once to compute fingerprints; later stages work on distinct fingerprints. These
are grouped into tiles by popcount (number of set bits). Two tiles are compared exhaustively with
XOR and popcount, unless their popcounts differ by more than the Hamming radius.

To keep the cost linear, tiles are built within LSH buckets (the `lane` column). Fingerprints within
the radius match on at least one of radius + 1 bit bands, so each is assigned to one bucket per
band, keyed on enough of that band's bits to keep the bucket size constant. With billions of
fingerprints a single band has too few bits, so buckets are keyed on any two of radius + 2 bands, or
three of radius + 3. Banding introduces no false negatives.

A text that is null or has no words gets fingerprint 0 and is matched like any other. A null
`doc_id` sorts last, and each duplicate input row produces its own result row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from basketweave.kernels.batches import row_slices
from basketweave.llm.components import (
    LINK_COLUMNS,
    LINKS_PER_TASK,
    find_component_roots,
    spanning_links,
)
from basketweave.llm.rows import (
    row_key_without_text,
    join_groups,
    rename_by_position,
    select_id_and_text,
    get_column_index,
)
from basketweave.llm.texts import (
    Words,
    lengths_to_bounds,
    concat_ranges,
    text_slices,
    xxh64,
)
from basketweave.runtime.staging import Measured, materialize, written

BITS = 64
HASH_SEED = 42

SHINGLES_PER_BATCH = 1 << 15
COMPARISONS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHashSettings:
    """`shingle_words` and `radius` determine the result; the rest only affect partitioning."""

    shingle_words: int = 3
    radius: int = 3
    lane_size: int = 16_384
    tile_size: int = 4096
    links_per_task: int = LINKS_PER_TASK


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` words
    joined by spaces, or all the words of a shorter text. Repeated shingles count each time.
    """
    words = Words.of(texts)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(lengths_to_bounds(words.counts)[:-1], shingle_counts)
    row_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    separator = pa.scalar(b" ", pa.large_binary())
    # Each pass counts four hash bits at once, using 16-bit counters packed into a uint64.
    votes = np.zeros((len(texts), 4, 16), np.int64)
    counter_mask = np.uint64(0x0001_0001_0001_0001)
    for chunk in row_slices(len(starts), 1, SHINGLES_PER_BATCH):
        start, width = starts[chunk], widths[row_ids[chunk]]
        word_indices = (
            pa.array(start + k, mask=width <= k) for k in range(shingle_words)
        )
        columns = [words.values.take(indices) for indices in word_indices]
        shingles = pc.binary_join_element_wise(
            *columns, separator, null_handling="skip"
        )
        hashes = xxh64(shingles, HASH_SEED)
        chunk_rows, row_starts = np.unique(row_ids[chunk], return_index=True)
        for bit in range(16):
            packed_counts = np.add.reduceat((hashes >> bit) & counter_mask, row_starts)
            votes[chunk_rows, :, bit] += packed_counts.view(np.uint16).reshape(-1, 4)
    majority = 2 * votes.reshape(-1, BITS) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def choose_band_masks(num_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match on at least one.

    Selects the banding scheme with the lowest estimated cost for `num_fingerprints`.
    """
    target_bits = math.log2(max(num_fingerprints / settings.lane_size, 1))

    def build_masks(bands_per_mask: int) -> list[int]:
        num_bands = settings.radius + bands_per_mask
        band_width = BITS // num_bands
        low_bits = (1 << min(band_width, math.ceil(target_bits / bands_per_mask))) - 1
        band_combinations = combinations(range(num_bands), bands_per_mask)
        return [
            sum(low_bits << k * band_width for k in bands)
            for bands in band_combinations
        ]

    def estimate_cost(masks: list[int]) -> int:
        return len(masks) * max(
            num_fingerprints >> masks[0].bit_count(), settings.lane_size
        )

    return min([0], build_masks(1), build_masks(2), build_masks(3), key=estimate_cost)


def _build_tiles(fingerprints: Measured, settings: SimHashSettings) -> DataFrame:
    """Return (lane, ones, part, parts, members). Skewed buckets get several tiles per popcount."""
    masks = (
        np.uint64(choose_band_masks(fingerprints.rows, settings))
        .view(np.int64)
        .tolist()
    )
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = fingerprints.frame.select(
        "fingerprint",
        bit_count("fingerprint").alias("ones"),
        explode(array(*buckets)).alias("lane"),
    )
    skewed_buckets = materialize(
        bucketed.groupBy("lane", "ones")
        .count()
        .where(col("count") > settings.tile_size)
        .groupBy("lane")
        .agg(ceil(F.max("count") / settings.tile_size).alias("parts"))
    )
    return (
        bucketed.join(skewed_buckets.lookup, "lane", "left")
        .fillna(1, "parts")
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .groupBy("lane", "ones", "part", "parts")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_pairs_within_radius(
    lower: np.ndarray, upper: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    for chunk in row_slices(len(lower), len(upper), COMPARISONS_PER_BATCH):
        matches = np.flatnonzero(np.bitwise_count(lower[chunk, None] ^ upper) <= radius)
        if len(matches):
            lower_idx, upper_idx = np.divmod(matches, len(upper))
            yield np.stack([lower[chunk][lower_idx], upper[upper_idx]]).view(np.int64)


def hamming_links(
    fingerprints: Measured, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (node, root) connecting all distinct fingerprints within the Hamming radius."""
    tiles = written(_build_tiles(fingerprints, settings))
    exploded = tiles.withColumn("gap", explode(sequence(lit(0), lit(settings.radius))))
    exploded = exploded.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    join_keys = ["lane", "ones", "gap", "lower_part", "upper_part"]
    lower = exploded.selectExpr("lane", "ones", "gap", "part", "other", "members")
    upper = exploded.selectExpr("lane", "ones - gap", "gap", "other", "part", "members")
    pairs = lower.toDF(*join_keys, "lower").join(
        upper.toDF(*join_keys, "upper").hint("merge"), join_keys
    )

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for tile_pair in zip(*batch.columns):
                tile_arrays = (
                    tile.values.to_numpy().view(np.uint64) for tile in tile_pair
                )
                yield from _find_pairs_within_radius(*tile_arrays, settings.radius)

    candidates = pairs.where("gap > 0 OR lower_part <= upper_part").select(
        "lower", "upper"
    )
    return candidates.mapInArrow(
        lambda batches: spanning_links(find_matches(batches)), LINK_COLUMNS
    )


def _members(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, head) for each document.

    `head` identifies the first document in the row's near-duplicate group; null for singletons.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values = pa.array(
                compute_fingerprints(batch["text"], settings.shingle_words)
            )
            yield batch.drop_columns("text").append_column("fingerprint", values)

    hashed = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    schema = "doc_id bigint, text_hash bigint, fingerprint bigint"
    members = materialize(hashed.mapInArrow(add_fingerprints, schema), written)
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    by_fingerprint = members.frame.groupBy("fingerprint")
    fingerprints = materialize(
        by_fingerprint.agg(F.min(sort_key).alias("head"), count("*").alias("copies")),
        written,
    )
    roots = find_component_roots(
        hamming_links(fingerprints, settings), settings.links_per_task
    )
    with_root = fingerprints.frame.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_root = written(with_root.withColumn("root", coalesce("root", "fingerprint")))
    components = written(
        with_root.groupBy("root")
        .agg(
            F.min("head").alias("head"),
            count("*").alias("copies"),
            F.sum("copies").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    with_head = join_groups(
        with_root.drop("head"), components, "root", fingerprints.rows
    )
    duplicates = written(
        with_head.where("head IS NOT NULL").select(
            "fingerprint", with_root.copies, "head"
        )
    )
    return join_groups(members.frame, duplicates, "fingerprint", members.rows).drop(
        "copies"
    )


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling components by their smallest doc_id."""
    component_id = coalesce("head.doc_id", "doc_id").alias("component_id")
    return _members(docs, settings).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row of `docs` per near-duplicate group: the one with the smallest doc_id.

    Ties are broken by row content. Texts are not shuffled as long as the list of rows to drop is
    small enough to broadcast.
    """
    is_head = expr("doc_id <=> head.doc_id AND text_hash = head.text_hash")
    duplicate_keys = materialize(
        _members(docs, settings)
        .where("head IS NOT NULL")
        .groupBy("doc_id", "text_hash", is_head.alias("is_head"))
        .count()
        .where("NOT is_head OR count > 1")
        .drop("count"),
        written,
        repeated_heads=count_if("is_head"),
    )
    df = rename_by_position(docs)
    text_col = f"_{get_column_index(docs, 'text')}"
    join_condition = expr(
        f"bigint(_{get_column_index(docs, 'doc_id')}) <=> doc_id "
        f"AND xxhash64(coalesce(string({text_col}), '')) = text_hash"
    )
    deduped = df.join(duplicate_keys.lookup, join_condition, "left_anti")
    if duplicate_keys.totals["repeated_heads"]:
        ties = df.join(duplicate_keys.where("is_head").lookup, join_condition)
        first_row = min_by(
            struct(*df.columns), row_key_without_text(df, text_col)
        ).alias("row")
        deduped = deduped.union(
            ties.groupBy("doc_id", "text_hash").agg(first_row).select("row.*")
        )
    return deduped.toDF(*docs.columns)
