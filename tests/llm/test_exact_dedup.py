"""Test the hash index against grouping by text, with collisions, splits and incremental inserts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from basketweave.llm import exact_dedup
from basketweave.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_duplicates,
    duplicate_groups,
)
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_dataframe, make_edge_case_documents

ROWS = (
    make_edge_case_documents()
    + [(None, "only nameless rows")] * 2
    + [(200, "One "), (201, "One")]
)


def group_by_text(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups[row[1] or ""].append(row)
    return list(groups.values())


def reference_duplicate_groups(rows):
    groups = group_by_text(rows)
    return [
        (row[0], group[0][0], len(group), not rank)
        for group in groups
        for rank, row in enumerate(group)
    ]


def test_groups_and_deduplicated_rows_match_reference(spark):
    docs = make_dataframe(spark, ROWS)
    assert_rows_equal(
        duplicate_groups(docs).drop("digest"), reference_duplicate_groups(ROWS)
    )
    assert_rows_equal(
        drop_duplicates(docs), [group[0] for group in group_by_text(ROWS)]
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4000, key_bits=2)
    assert_rows_equal(
        index.insert(make_dataframe(spark, ROWS)).groups().drop("digest"),
        reference_duplicate_groups(ROWS),
    )


def test_splits_only_overflowing_buckets_and_doubles_directory():
    initial_directory = Directory(np.zeros(1, np.uint8))
    directory, within_capacity = initial_directory.split(
        np.array([6, 6, 1, 1, 1, 1, 1, 1]), capacity=6
    )
    assert within_capacity and directory.depths.tolist() == [3, 3, 2, 2, 1, 1, 1, 1]
    keys = np.arange(8) << 61
    assert (
        directory.buckets_of(keys).tolist()
        == [0b1000, 0b1001, 0b101, 0b101] + [0b11] * 4
    )
    assert not initial_directory.split(np.array([7, 1]), capacity=6)[1]


def test_incremental_inserts_grow_index_and_recover_from_failure(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=4000)

    def simulate_failure(*_):
        raise InterruptedError

    batches = [[], ROWS[:12], ROWS[12:-1], ROWS[-1:]]
    depths = [
        open_index().insert(make_dataframe(spark, batch)).directory.depth
        for batch in batches[:3]
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(exact_dedup, "_merge_in_owners", simulate_failure)
        open_index().insert(make_dataframe(spark, batches[3]))
    index = open_index().insert(make_dataframe(spark, batches[3]))
    assert depths == sorted(set(depths))
    assert_rows_equal(index.groups().drop("digest"), reference_duplicate_groups(ROWS))
    assert_rows_equal(index.documents(), [group[0] for group in group_by_text(ROWS)])
    with pytest.raises(ValueError):
        index.insert(make_dataframe(spark, ROWS).select("text", "doc_id"))


def test_handles_skew_from_heavily_duplicated_row(spark, without_broadcasts):
    rows = [(7, "crowd")] * 2000 + [(doc_id, str(doc_id)) for doc_id in range(4000)]
    actual = collect_sorted_rows(
        duplicate_groups(make_dataframe(spark, rows)).drop("digest")
    )
    assert Counter(actual) == Counter(reference_duplicate_groups(rows))
