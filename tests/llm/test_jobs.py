"""Test the built-in jobs and pipeline against reference SQL, edge cases and the sample corpus."""

import hashlib
import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from basketweave.llm import jobs, jobs_sql
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_decontamination import BENCHMARK_ITEMS

EXPECTED_COLUMNS = {
    jobs.personal_data_report: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    jobs.contamination_report: "doc_id n_words n_hit n_items items_sha256 contaminated longest_run",
    jobs.shuffled_shards: "doc_id size text_crc32 law shard slot grown_shard",
    jobs.near_duplicate_report: "doc_id fingerprint component_id",
    jobs.quality_report: "doc_id held_out score predicted",
    jobs.url_verdicts: "page_id host path rule verdict",
    jobs.language_model_report: (
        "doc_id held_out n_tokens n_known train_tokens base_score score perplexity"
    ),
    jobs.packed_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    jobs.toxicity_report: "doc_id held_out score predicted",
    jobs.exact_duplicate_report: "doc_id keep_id group_size kept text_sha256",
}
REFERENCE_QUERIES = {
    jobs.contamination_report: jobs_sql.CONTAMINATION,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS,
    jobs.exact_duplicate_report: jobs_sql.EXACT_DUPLICATES,
}

# Column names that could collide: job outputs, operators' intermediate columns and edge cases.
CONFLICTING_COLUMNS = sorted(
    {name for names in EXPECTED_COLUMNS.values() for name in names.split()[1:]}
    | {
        "_0",
        "_1",
        "a.b",
        "bucket",
        "copies",
        "count",
        "draw",
        "key",
        "label",
        "record",
        "text_hash",
    }
)

# Synthetic URLs.
PAGES = [
    (1, "https://WWW.example.net/en/1?q#f"),
    (1, "https://WWW.example.net/en/1?q#f"),
    (2, "http://casino-win.example.org/fr/"),
    (3, "http://casino-win.example.org/en/"),
    (4, "http://a.example.com/de/x"),
    (5, "http://b.net"),
    (None, "ftp://b.net/"),
    (6, None),
    (7, ""),
]


def name_of(job):
    return job.__name__


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(112)] + [
        (None, 1, 1),
        (1, None, None),
    ]
    write_corpus(
        corpus_dir,
        documents=make_edge_case_documents(),
        benchmark=BENCHMARK_ITEMS,
        labels=labels,
        pages=PAGES,
    )
    for path in (corpus_dir / "documents.parquet", corpus_dir / "pages.parquet"):
        table = pq.read_table(path)
        for name in CONFLICTING_COLUMNS:
            table = table.append_column(
                name, [[None, *["clash"] * (table.num_rows - 1)]]
            )
        pq.write_table(table, path)
    return str(corpus_dir)


@pytest.mark.usefixtures("without_slow_operators")
@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=name_of)
def test_jobs_match_reference_sql(spark, odd_corpus, sample_shop, job):
    for corpus_dir in (odd_corpus, sample_shop):
        assert (
            assert_matches_sql(
                job(spark, corpus_dir), REFERENCE_QUERIES[job], corpus_dir
            )
            > 0
        )


@pytest.mark.usefixtures("without_slow_operators")
@pytest.mark.parametrize(
    "job",
    [job for job in EXPECTED_COLUMNS if job not in REFERENCE_QUERIES],
    ids=name_of,
)
def test_every_edge_case_row_has_complete_result(spark, odd_corpus, job):
    result_df = job(spark, odd_corpus)
    assert result_df.columns == EXPECTED_COLUMNS[job].split()
    rows = [
        row.asDict() for row in result_df.drop("grown_shard", "component_id").collect()
    ]
    id_counts = Counter(row.pop("doc_id") for row in rows if not row.get("piece"))
    assert id_counts == Counter(doc_id for doc_id, _ in make_edge_case_documents())
    assert all(
        value is not None and value == value for row in rows for value in row.values()
    )


@pytest.mark.parametrize("job", [*EXPECTED_COLUMNS, corpus_pipeline.run], ids=name_of)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert (
        result_df.columns
        == EXPECTED_COLUMNS.get(job, EXPECTED_COLUMNS[jobs.packed_sequences]).split()
    )
    assert result_df.collect() == []


def test_pii_report_counts_and_lists_spans_by_type(spark, tmp_path):
    # Synthetic phone number and email addresses.
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "é +1 202 555 0143, a@b.example or c@d.example")]
    )
    spans = "email:19:30,email:34:45,phone:2:17"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert collect_sorted_rows(jobs.personal_data_report(spark, corpus_dir)) == [
        (1, 2, 0, 0, 1, digest, spans)
    ]


@pytest.mark.parametrize(
    "job, label, folds, fold",
    [(jobs.quality_report, "quality", 4, 2), (jobs.toxicity_report, "toxic", 3, 1)],
)
def test_held_out_documents_are_classified_accurately(
    spark, sample_shop, job, label, folds, fold
):
    labels = pq.read_table(f"{sample_shop}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels[label]))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in collect_sorted_rows(
        job(spark, sample_shop)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        confusion_matrix[true_labels.get(doc_id), predicted] += held_out
    assert all(confusion_matrix[c, c] > 5 * confusion_matrix[c, 1 - c] for c in (0, 1))


@pytest.mark.parametrize(
    "job, folds, fold", [(jobs.quality_report, 4, 2), (jobs.toxicity_report, 3, 1)]
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, job, folds, fold
):
    def run_job(held_out_label: int):
        is_held_out = [zlib.crc32(str(k).encode()) % folds == fold for k in range(60)]
        label_values = [
            held_out_label if held_out else k % 2
            for k, held_out in enumerate(is_held_out)
        ]
        labels = [(k, label, label) for k, label in enumerate(label_values)]
        corpus_dir = tmp_path_factory.mktemp("labelled")
        return job(
            spark,
            write_corpus(
                corpus_dir, documents=make_edge_case_documents(), labels=labels
            ),
        )

    assert_rows_equal(run_job(0), collect_sorted_rows(run_job(1)))


def test_language_model_outperforms_baseline_on_held_out_text(spark, sample_shop):
    held_out_df = jobs.language_model_report(spark, sample_shop).where("held_out")
    model_score, baseline_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()
    assert baseline_score < model_score < 0


def test_each_stage_removes_only_its_target_document(spark, tmp_path):
    rng = Random(5)
    clean_rows = [(k, generate_text(rng, 1500)) for k in range(20)]
    passage = generate_text(rng, 40)
    injected_rows = [
        (20, "you stupid pathetic m0ron"),  # synthetic toxic text
        (21, clean_rows[0][1]),
        (22, clean_rows[1][1] + " ka"),
        (23, f"{generate_text(rng, 50)} {passage}"),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=clean_rows + injected_rows, benchmark=[(1, passage)]
    )
    docs_df = make_dataframe(spark, clean_rows + injected_rows)
    remaining_ids = set(range(24))
    for (_, stage), removed_id in zip(corpus_pipeline.STAGES, (20, 0, 22, 23)):
        docs_df = stage(spark, docs_df, corpus_dir)
        remaining_ids.remove(removed_id)
        assert collect_sorted_rows(docs_df) == [
            row for row in clean_rows + injected_rows if row[0] in remaining_ids
        ]
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == remaining_ids


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=name_of
)
def test_stages_preserve_schema_and_edge_case_values(spark, odd_corpus, stage):
    docs_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").withColumns(
        {
            "tags": expr("map('k', array(doc_id))"),
            "seen": expr("timestamp'2025-01-02 03:04:05'"),
        }
    )
    filtered_df = stage(spark, docs_df, odd_corpus)
    assert filtered_df.dtypes == docs_df.dtypes
    before, after = (Counter(map(repr, df.collect())) for df in (docs_df, filtered_df))
    assert after <= before and after.total() > 50


def test_pipeline_packs_edge_case_corpus(spark, odd_corpus):
    pieces = corpus_pipeline.run(spark, odd_corpus).collect()
    id_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert (
        id_counts[106] <= 1
        and id_counts[100] + id_counts[101] + id_counts[102] == 1
        and id_counts[111] == 0
    )
