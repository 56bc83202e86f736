"""Test SimHash fingerprints, similarity edges and connected components against brute force."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from basketweave.llm.components import find_component_roots
from basketweave.llm.rows import join_groups
from basketweave.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    compute_fingerprints,
    hamming_links,
    choose_band_masks,
    near_duplicate_groups,
)
from basketweave.runtime.staging import BROADCAST_LIMIT_SETTING, materialize
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    split_words,
    generate_text,
)


def plain_fingerprint(text):
    words = split_words(text)
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)]
    return sum(bit << position for position, bit in enumerate(bits)) - (bits[63] << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def group_by_hamming_distance(fingerprints, radius=3):
    values = np.array(fingerprints).view(np.uint64)
    edges = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return reference_components(range(len(values)), edges.tolist())


def test_fingerprints_accumulate_across_shingle_batches():
    texts = ["a b c " * 40_000, generate_text(Random(0), 5)]
    assert compute_fingerprints(pa.array(texts), 3).tolist() == list(
        map(plain_fingerprint, texts)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_documents()
    fingerprints, expected = [plain_fingerprint(text) for _, text in rows], []
    for group in group_by_hamming_distance(fingerprints):
        min_doc_id = min(
            (rows[k][0] for k in group if rows[k][0] is not None), default=None
        )
        expected += [(rows[k][0], fingerprints[k], min_doc_id) for k in group]
    assert (2**62, -5) in [(row[0], row[2]) for row in expected]
    assert_rows_equal(near_duplicate_groups(make_dataframe(spark, rows)), expected)


@pytest.mark.parametrize("radius, lane_size", [(3, 10_000), (3, 20), (0, 20), (6, 1)])
def test_banding_and_tiling_preserve_connected_components(spark, radius, lane_size):
    rng, values = Random(radius), [0, 2**64 - 1]
    while len(values) < 900:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        values.append(
            rng.choice(values) ^ flip_mask if len(values) % 9 else rng.getrandbits(64)
        )
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()
    materialized = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    edges_df = hamming_links(
        materialized, SimHashSettings(radius=radius, lane_size=lane_size, tile_size=16)
    )
    index_pairs = [
        tuple(map(fingerprints.index, edge)) for edge in collect_sorted_rows(edges_df)
    ]
    assert reference_components(
        range(len(fingerprints)), index_pairs
    ) == group_by_hamming_distance(fingerprints, radius)


@pytest.mark.parametrize(
    "rows, lanes", [(0, 1), (10**6, 4), (10**11, 10), (10**13, 20)]
)
def test_band_masks_bound_bucket_size_and_tolerate_three_bit_flips(rows, lanes):
    masks = choose_band_masks(rows, settings := SimHashSettings())
    assert (
        len(masks) == lanes
        and rows >> min(map(int.bit_count, masks)) <= settings.lane_size
    )
    flip_masks = np.uint64(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    )
    assert (flip_masks[:, None] & np.uint64(masks) == 0).any(axis=1).all()


@pytest.mark.parametrize("rows", [10**9, 10**11])
def test_large_corpus_banding_preserves_connected_components(spark, rows):
    rng = Random(4)
    originals = [rng.getrandbits(64) for _ in range(150)]
    perturbed = [
        x ^ sum(1 << bit for bit in rng.sample(range(64), 3 + x % 2)) for x in originals
    ]
    fingerprints = np.uint64(originals + perturbed).view(np.int64).tolist()
    materialized = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    edges = collect_sorted_rows(hamming_links(replace(materialized, rows=rows)))
    index_pairs = [tuple(map(fingerprints.index, edge)) for edge in edges]
    assert reference_components(
        range(len(fingerprints)), index_pairs
    ) == group_by_hamming_distance(fingerprints)


@pytest.mark.parametrize("limit", [10**6, 1000], ids=["broadcast", "salted"])
def test_chain_and_star_components_converge_over_multiple_iterations(
    spark, configure, limit
):
    configure(BROADCAST_LIMIT_SETTING, limit)
    edges = (
        [(k, k + 1) for k in range(150)]
        + [(-1, -k) for k in range(2, 99)]
        + [(500, 501)]
    )
    actual = collect_sorted_rows(
        find_component_roots(
            spark.createDataFrame(edges, "node bigint, root bigint"), links_per_task=12
        )
    )
    nodes = {node for edge in edges for node in edge}
    root_by_node = dict(actual)
    assert len(root_by_node) == len(actual)
    root_sets = [
        {root_by_node.get(node, node) for node in component}
        for component in reference_components(nodes, edges)
    ]
    assert [len(roots) for roots in root_sets] == [1, 1, 1] and len(
        set.union(*root_sets)
    ) == 3


def test_deduplication_keeps_one_row_per_group(spark, without_broadcasts):
    rows = (
        make_edge_case_documents()
        + [(300, "twice the same row")] * 2
        + [(None, "only nameless rows")] * 2
    )
    groups = group_by_hamming_distance([plain_fingerprint(text) for _, text in rows])
    deduped_rows = collect_sorted_rows(
        drop_near_duplicates(make_dataframe(spark, rows))
    )
    assert len(deduped_rows) == len(groups)
    for members in ([rows[k] for k in group] for group in groups):
        ids = [doc_id for doc_id, _ in members if doc_id is not None]
        assert [row[0] for row in deduped_rows if row in members] == [
            min(ids, default=None)
        ]


def test_skewed_join_key_is_spread_across_partitions(
    spark, configure, without_broadcasts
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members_df = spark.range(20_000).selectExpr("id", "if(id < 19000, -1, id) AS key")
    groups_df = spark.createDataFrame([(-1, 19_000)], "key bigint, copies bigint")
    joined_df = join_groups(members_df, groups_df, "key", 20_000).where(
        "copies = 19000"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 19_000 and max(partition_sizes) < 4000
