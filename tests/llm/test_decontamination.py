"""Test suffix-array decontamination against a sliding-window reference implementation."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import decontamination
from basketweave.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    longest_matches,
)
from basketweave.llm.suffix_array import SuffixArray
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    TABLE_SCHEMAS,
    make_dataframe,
    ascii_lower,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)

DOCUMENTS = make_edge_case_documents()
BENCHMARK_ITEMS = [
    (2, DOCUMENTS[1][1][:200].upper()),
    (10, DOCUMENTS[1][1][:200].replace(" ", ", ")),
    (10, DOCUMENTS[1][1][:200].replace(" ", ", ")),
    (3, "One-two!"),
    (4, "again " * 40),
    (5, DOCUMENTS[-3][1][90_000:90_400] + " something new"),
    (6, DOCUMENTS[8][1][-40:] + " " + DOCUMENTS[9][1][:40]),
    (None, "without any id"),
    (7, None),
    (8, "..."),
]


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(doc_id, text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text))
        for item_id, item_text in items
        if tokenize_words(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[k : k + ngram_size])
            for k in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    ends = sorted(
        pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
    )
    longest_span = max((end - start for start, end in zip(starts, ends)), default=0)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted_ids,
        longest_span,
        list(zip(starts, ends)),
        is_contaminated,
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), max_size=60), st.lists(st.integers(0, 3), max_size=20)
)
def test_suffix_array_matches_naive_sort_and_search(text, pattern):
    suffix_array = SuffixArray.build(np.array(text := [*text, 9]))
    assert suffix_array.order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lengths, positions = suffix_array.longest_matches(
        np.array(pattern := [*pattern, -1])
    )
    for start, (length, pos) in enumerate(zip(lengths, positions)):
        extended_match = pattern[start : start + length + 1]
        assert text[pos : pos + length] == extended_match[:-1]
        assert all(text[k : k + length + 1] != extended_match for k in range(len(text)))


@pytest.mark.parametrize("shard_bytes, items_per_block", [(1 << 22, 4096), (900, 2)])
def test_overlap_matches_sliding_window_reference(
    spark, monkeypatch, shard_bytes, items_per_block
):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", items_per_block)
    benchmark = make_dataframe(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    actual = benchmark_overlap(
        make_dataframe(spark, DOCUMENTS), benchmark, shard_bytes=shard_bytes
    )
    expected = [reference_overlap(*row, BENCHMARK_ITEMS) for row in DOCUMENTS]
    assert sum(row[-1] for row in expected) >= 4
    assert_rows_equal(actual, expected)


def test_drops_document_at_five_percent_overlap(spark):
    passage = generate_text(Random(0), 13)
    rows = [
        (1, passage + " z" * 247),
        (2, passage + " z" * 248),
        (3, passage.rsplit(" ", 1)[0]),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean_docs = drop_contaminated(
        docs, make_dataframe(spark, [(1, passage)], TABLE_SCHEMAS["benchmark"])
    )
    assert collect_sorted_rows(clean_docs) == rows[1:]
    assert "Exchange" not in get_physical_plan(clean_docs)


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = make_dataframe(
        spark, [(1, "x a b y"), (2, "p q b c d"), (3, "c"), (4, None)]
    )
    benchmark = make_dataframe(spark, [(9, "a b c d e")], TABLE_SCHEMAS["benchmark"])
    assert collect_sorted_rows(longest_matches(docs, benchmark, shard_bytes=1)) == [
        ("9", 0, 2, 1, 1),
        ("9", 1, 3, 2, 2),
        ("9", 2, 2, 2, 3),
        ("9", 3, 1, 2, 4),
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    benchmark = make_dataframe(spark, [], TABLE_SCHEMAS["benchmark"])
    assert_rows_equal(
        drop_contaminated(make_dataframe(spark, DOCUMENTS), benchmark), DOCUMENTS
    )
