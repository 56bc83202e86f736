"""Test that job results are unchanged when stages are retried after losing shuffle output."""

import pytest

from basketweave.llm import jobs
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import make_edge_case_documents, write_corpus
from tests.llm.test_decontamination import BENCHMARK_ITEMS
from tests.llm.test_jobs import EXPECTED_COLUMNS, PAGES, name_of
from tests.losses import losing_shuffles


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(112)]
    tables = {
        "documents": make_edge_case_documents(),
        "benchmark": BENCHMARK_ITEMS,
        "labels": labels,
        "pages": PAGES,
    }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.mark.parametrize(
    "job", [j for j in EXPECTED_COLUMNS if j != jobs.packed_sequences], ids=name_of
)
def test_shuffle_loss_does_not_affect_results(spark, corpus, job):
    with losing_shuffles(spark):
        recovered_rows = collect_sorted_rows(job(spark, corpus))
    assert_rows_equal(job(spark, corpus), recovered_rows)


def test_each_piece_is_packed_exactly_once_after_shuffle_loss(spark, corpus):
    with losing_shuffles(spark):
        recovered_rows = collect_sorted_rows(jobs.packed_sequences(spark, corpus))
    pieces_df = jobs.packed_sequences(spark, corpus).drop("sequence_id", "offset")
    assert_rows_equal(pieces_df, [row[:-2] for row in recovered_rows])
    sequence_lengths = {}
    for *_, length, _, sequence_id, offset in sorted(
        recovered_rows, key=lambda row: row[-1]
    ):
        assert offset == sequence_lengths.get(sequence_id, 0) <= 1024 - length
        sequence_lengths[sequence_id] = offset + length
