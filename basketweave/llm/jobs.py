"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, octet_length, sha2

from basketweave.llm import (
    decontamination,
    exact_dedup,
    packing,
    sharding,
    simhash,
    toxicity,
)
from basketweave.llm.labels import in_fold
from basketweave.llm.language_model import LanguageModel
from basketweave.llm.personal_data import PersonalDataFinder
from basketweave.llm.personal_patterns import KINDS
from basketweave.llm.quality import QualityModel
from basketweave.llm.rows import text_or_empty
from basketweave.llm.tables import read_documents, read_table
from basketweave.llm.url_filter import apply_url_rules, suspect_hosts
from basketweave.runtime.staging import new_staging_path

DECISION_THRESHOLD = 0.7

# The fold held out from each model's training data, as (num_folds, fold).
HELD_OUT_OF_QUALITY = (4, 2)
HELD_OUT_OF_LANGUAGE_MODEL = (7, 2)
HELD_OUT_OF_TOXICITY = (3, 1)

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def _format_spans(spans_col: str) -> Column:
    return expr(
        f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of standard-format PII, plus all detected spans."""
    docs = read_documents(spark, data_dir)
    counts = [
        f"bigint(size(filter(pattern_spans, s -> s.kind = '{k}'))) AS n_{k}"
        for k in KINDS
    ]
    return (
        PersonalDataFinder.from_patterns(docs)
        .find(docs)
        .select(
            "doc_id",
            *map(expr, counts),
            sha2(_format_spans("pattern_spans"), 256).alias("base_sha256"),
            _format_spans("spans").alias("spans"),
        )
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a contamination flag."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.benchmark_overlap(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_run",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shard files with equal row counts and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    text = text_or_empty("record.text")
    return sharding.write_shards(
        docs, new_staging_path(spark, "shards"), shards, seed
    ).select(
        "record.doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def _training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: tuple
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels")
    return labels.where(~in_fold(*held_out)).select("doc_id", col(name).alias("label"))


def _scores_to_predictions(scores: DataFrame, held_out: tuple) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*held_out).alias("held_out"), "score", predicted
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose and its predicted label."""
    docs = read_documents(spark, data_dir)
    model = QualityModel.fit(
        docs, _training_labels(spark, data_dir, "quality", HELD_OUT_OF_QUALITY)
    )
    return _scores_to_predictions(model.score(docs), HELD_OUT_OF_QUALITY)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. If no rule matches, block only suspicious hosts."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return apply_url_rules(pages, rules, suspect_hosts(pages))


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model and a unigram baseline."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*HELD_OUT_OF_LANGUAGE_MODEL)
    model = LanguageModel.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's token checksum and position in a packed 1,024-token sequence.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    chunks = packing.tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sequence_layout` of all documents."""
    return sequence_layout(read_documents(spark, data_dir))


def toxicity_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.Lexicon:
    """Learn a lexicon from `docs` and the labels in `data_dir`, excluding the held-out fold."""
    labels = _training_labels(spark, data_dir, "toxic", HELD_OUT_OF_TOXICITY)
    return toxicity.learn_lexicon(docs, labels)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.toxicity_scores(docs, toxicity_lexicon(spark, docs, data_dir))
    return _scores_to_predictions(scores, HELD_OUT_OF_TOXICITY)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical document id, duplicate group size and text digest."""
    groups = exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")
