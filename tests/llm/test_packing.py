"""Test encoding against the reference tokenizer, and packing for losslessness and efficiency."""

import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketweave.llm.packing import (
    PackingSettings,
    assemble_sequences,
    best_fit,
    pack,
    tokenize_into_pieces,
)
from basketweave.llm.tokens import Encoder
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_dataframe, make_edge_case_documents

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u2003",
    "'s",
    "'",
    "a",
    "é",
    "1",
    "!",
    "中",
]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]) | st.text(max_size=3)
).map("".join)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(get_tokenizer_path(request.param)).read_text())


def get_sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Return the token count of each sequence from (sequence_id, offset, length) rows.

    Assert that the pieces are contiguous and that no sequence exceeds the capacity.
    """
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_token_ids_match_reference_tokenizer(encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == expected


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_matches_linear_scan(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in bin_loads if load + size <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bin_ids, _ = best_fit(np.array(sizes, np.int64), 20)
    assert sorted(load for load in np.bincount(bin_ids, sizes) if load) == sorted(
        bin_loads
    )


def test_documents_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_documents(),
        (200, " a" * 63),
        (201, " a" * 64),
        (202, " a" * 127),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    pieces_df = tokenize_into_pieces(
        make_dataframe(spark, rows), get_tokenizer_path(), 2, capacity=64
    )
    packed_df = pack(
        pieces_df, PackingSettings(capacity=64, group_pieces=300, fan_in=3)
    )
    assert_rows_equal(packed_df.select(pieces_df.columns), expected)
    get_sequence_lengths(
        collect_sorted_rows(packed_df.select("sequence_id", "offset", "length")), 64
    )
    unpacked = Counter()
    for _, ids, doc_ids, lengths in collect_sorted_rows(assemble_sequences(packed_df)):
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        unpacked.update(zip(doc_ids, map(bytes, parts)))
    assert unpacked == Counter((row[0], row[-1]) for row in expected)


def test_merging_partial_sequences_across_groups_limits_unused_capacity(spark):
    rng = Random(0)
    lengths = [rng.randint(1, 12) for _ in range(1200)]
    pieces_df = spark.createDataFrame(
        pa.table({"length": lengths, "fill": lengths, "offset": lengths})
    )
    packed_df = pack(
        pieces_df, PackingSettings(capacity=256, group_pieces=45, fan_in=4)
    )
    sequence_lengths = get_sequence_lengths(
        collect_sorted_rows(packed_df.select("sequence_id", "offset", "length")), 256
    )
    assert (
        sum(sequence_lengths) == sum(lengths)
        and len(sequence_lengths) <= 1.1 * sum(lengths) / 256
    )


def test_packs_large_pieces_separately_and_rejects_oversized_pieces(spark):
    pieces_df = spark.range(200).selectExpr("600L AS length")
    assert (
        pack(pieces_df, PackingSettings(group_pieces=50)).where("offset = 0").count()
        == 200
    )
    with pytest.raises(ValueError):
        pack(pieces_df, PackingSettings(capacity=599))
