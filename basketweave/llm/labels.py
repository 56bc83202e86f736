"""Preparation of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    crc32,
    explode,
    min_by,
    xxhash64,
)

from basketweave.kernels.batches import from_rows
from basketweave.llm.rows import bounded_sample, select_id_and_text
from basketweave.llm.texts import Words, lengths_to_bounds, map_texts, mix_hashes, xxh64
from basketweave.runtime.staging import Measured, checkpointed, materialize, written

MINHASH_SIZE = 8


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> Measured:
    """Return (doc_id, text, label) for at most `max_examples` ids in `labels` (doc_id, label).

    Ids are sampled by hash and broadcast to avoid shuffling the corpus. Null ids, labels other than
    0 and 1, and ids with conflicting labels are dropped. For an id with several texts, only the
    text with the lowest hash is kept. The `positives` total counts the examples labelled 1.
    """
    valid_labels = materialize(
        labels.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "CAST(label AS INT) AS label"
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    sampled = bounded_sample(
        valid_labels.frame, xxhash64("doc_id"), valid_labels.rows, max_examples
    )
    examples = (
        select_id_and_text(docs)
        .join(broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label")
        .agg(min_by("text", xxhash64("text")).alias("text"))
    )
    return materialize(examples, written, positives=count_if(col("label") == 1))


def _minhash_signatures(texts: pa.Array) -> list[pa.Array]:
    """Compute each text's MinHash signature over five-word shingles."""
    words = Words.of(texts)
    vocabulary, word_ids = words.coded()
    padded = np.insert(
        xxh64(vocabulary)[word_ids], np.repeat(np.cumsum(words.counts), 4), 0
    )
    shingles = padded
    for offset in range(1, 5):
        shingles = mix_hashes(shingles) ^ np.roll(padded, -offset)
    starts = lengths_to_bounds(words.counts + 4)[:-1]
    max_hash = np.iinfo(np.uint64).max
    seeded_hashes = (
        np.where(padded > 0, mix_hashes(shingles + seed), max_hash)
        for seed in range(MINHASH_SIZE)
    )
    signatures = np.stack(
        [np.minimum.reduceat(hashes, starts) for hashes in seeded_hashes], axis=1
    )
    return [from_rows(signatures.view(np.int64))]


def deduplicate_examples(examples: Measured) -> DataFrame:
    """Drop `examples` that are near duplicates of one with a lower id and the same label.

    Otherwise, incidental wording in a heavily duplicated text would look predictive of its label.
    """
    signatures = map_texts(examples.frame, _minhash_signatures, "sketch array<bigint>")
    minhashes = signatures.join(examples.frame.drop("text"), "doc_id")
    minhashes = checkpointed(
        minhashes.select("doc_id", "label", explode("sketch").alias("mark"))
    )
    min_doc_ids = minhashes.groupBy("mark", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    kept_ids = (
        min_doc_ids.groupBy("doc_id").count().where(2 * col("count") > MINHASH_SIZE)
    )
    return examples.frame.join(materialize(kept_ids.select("doc_id")).lookup, "doc_id")
