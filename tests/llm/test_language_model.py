"""Test the sharded language model against a dictionary-based Kneser-Ney reference."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import hash_arrays
from basketweave.llm.hash_arrays import HashArrays
from basketweave.llm.language_model import (
    END,
    FIRST_WORD,
    START,
    UNKNOWN,
    LanguageModel,
)
from basketweave.llm.shared_files import map_arrays
from basketweave.llm.texts import lengths_to_bounds
from basketweave.llm.varints import packed, decode_varints
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    split_words,
    get_physical_plan,
    generate_text,
)
from tests.losses import losing_shuffles


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[k : k + order]) for k in range(len(tokens) - order + 1)]


def reference_scores(train_rows, eval_rows, order):
    counts = {
        order: Counter(
            ngram for _, text in train_rows for ngram in extract_ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for n, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
        t, discounts[n] = Counter(ngram_counts.values()), [0, 0.5, 1, 1.5]
        if all(t[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                for k in (1, 2, 3)
            ]
            discounts[n] = [0, *estimates] if min(estimates) > 0 else discounts[n]

    @cache
    def get_context_totals(context):
        context_counts = counts_by_context[context]
        return sum(
            discounts[len(context) + 1][min(count, 3)] for count in context_counts
        ), sum(context_counts)

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        (backoff_mass, total), lower_order_prob = get_context_totals(
            ngram[:-1]
        ), probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + backoff_mass * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    unigram_counts = Counter(
        ngram for _, text in train_rows for ngram in extract_ngrams(text, 1)
    )
    for doc_id, text in eval_rows:
        token_counts = [unigram_counts[ngram] for ngram in extract_ngrams(text, 1)]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        add_one_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        score = sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
        )
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), add_one_score, score, 10 ** (-score / len(token_counts))


@pytest.mark.parametrize(
    "order, shard_tokens, fan_out",
    [(1, 10**6, 9), (2, 9000, 9), (3, 4000, 3), (4, 10**6, 9)],
)
def test_scores_match_reference_kneser_ney(spark, order, shard_tokens, fan_out):
    train_rows = make_edge_case_documents()
    eval_rows = [
        *train_rows,
        (500, generate_text(Random(9), 300) + " never seen"),
        (501, "<s> </s> <unk>"),
    ]
    model = LanguageModel.fit(
        make_dataframe(spark, train_rows), order, None, shard_tokens, fan_out
    )
    assert_rows_equal(
        model.score(make_dataframe(spark, eval_rows)),
        reference_scores(train_rows, eval_rows, order),
    )


@pytest.mark.parametrize("training", [[], [(1, None)], [(1, "a b"), (2, "a")]])
def test_tiny_corpora_use_fallback_discounts(spark, training):
    eval_rows = [(1, "a b c"), (2, "")]
    model = LanguageModel.fit(make_dataframe(spark, training), shard_tokens=1)
    assert_rows_equal(
        model.score(make_dataframe(spark, eval_rows)),
        reference_scores(training, eval_rows, 3),
    )


def test_saved_model_probabilities_sum_to_one(spark, tmp_path):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    model_dir = str(tmp_path / "a model")
    LanguageModel.fit(docs_df, folder=model_dir)
    model = LanguageModel.load(spark, model_dir)
    vocab_ids = [
        END,
        UNKNOWN,
        *range(FIRST_WORD, FIRST_WORD + model.distinct_tokens - 1),
    ]
    for context in ([START, START], [START, 5], [4, 5], [UNKNOWN, 6], [7, UNKNOWN]):
        tokens = np.array(
            [[*context, token_id] for token_id in vocab_ids], np.uint64
        ).ravel()
        assert model.token_probabilities(tokens)[2::3].sum() == pytest.approx(1)
    with pytest.raises(FileExistsError):
        LanguageModel.fit(docs_df, folder=model_dir)


def test_hash_arrays_round_trip_with_zero_copy_reads(spark, tmp_path):
    rng = np.random.default_rng(0)
    hashes = np.unique(rng.integers(0, 2**64, 600_000, np.uint64))
    counts = rng.integers(1, 2**40, (2, len(hashes)), np.uint64)
    table = HashArrays(str(tmp_path), shards=1, width=2)
    table.save_shard(0, hashes[::2], counts[:, ::2])
    counts[:, 1::2] = 0
    assert np.array_equal(table.listed(spark).look_up(hashes), counts.T)
    assert not map_arrays(f"{tmp_path}/0.arrow")["keys"].flags.owndata


@pytest.mark.parametrize("order, owners", [(1, 2), (3, 4)])
def test_partitioned_model_scores_match_reference(spark, order, owners):
    train_rows = make_edge_case_documents()
    eval_rows = [
        *train_rows,
        (500, generate_text(Random(9), 300) + " never seen"),
        *[(501, "ka lo")] * 200,
    ]
    model = LanguageModel.fit(
        make_dataframe(spark, train_rows), order, shard_tokens=6000
    )
    limits = {"mapped_bytes": model.size_bytes // owners + 1, "slice_bytes": 9000}
    for rows in (eval_rows, [(1, None), (2, " ")], []):
        scores_df = model.score(make_dataframe(spark, rows), **limits)
        assert "FlatMapCoGroupsInArrow" in get_physical_plan(scores_df)
        assert_rows_equal(scores_df, reference_scores(train_rows, rows, order))


def test_lookup_shuffle_loss_does_not_affect_scores(spark):
    docs_df = make_dataframe(spark, make_edge_case_documents())
    model = LanguageModel.fit(docs_df, shard_tokens=20_000)
    with losing_shuffles(spark):
        recovered_rows = collect_sorted_rows(
            model.score(docs_df, model.size_bytes // 2 + 1, slice_bytes=9000)
        )
    assert_rows_equal(model.score(docs_df), recovered_rows)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**64 - 1))))
def test_varint_encoding_round_trips(int_lists):
    numbers = sum(int_lists, [])
    bounds = lengths_to_bounds([len(values) for values in int_lists])
    encoded = packed(np.array(numbers, np.uint64), bounds)
    assert [decoded.tolist() for decoded in decode_varints(encoded)] == [
        numbers,
        bounds.tolist(),
    ]
    assert decode_varints(encoded[1:])[0].tolist() == sum(int_lists[1:], [])


@pytest.mark.parametrize("held_bytes, reads", [(1 << 30, 1), (1000, 3)])
def test_shard_without_mmap_is_cached_if_it_fits(
    tmp_path, monkeypatch, held_bytes, reads
):
    table = HashArrays(str(tmp_path), 1, 1, filled=frozenset({0}))
    hashes = np.uint64([1 << 60])
    table.save_shard(0, hashes, np.uint64([[7]]))
    monkeypatch.setattr(hash_arrays, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(hash_arrays, "is_mounted", lambda path: False)
    monkeypatch.setattr(hash_arrays, "map_arrays", mock_read := Mock(wraps=map_arrays))
    assert [table.look_up(hashes).item() for _ in range(3)] == [7, 7, 7]
    assert mock_read.call_count == reads
