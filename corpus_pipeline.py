"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of corpus tables. All but
the last stage filter rows and leave the columns unchanged. Both deduplication stages treat null and
empty texts as equal and retain one of them; duplicate rows are also reduced to one. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from basketweave.llm import decontamination, exact_dedup, jobs, simhash, toxicity
from basketweave.llm.tables import read_documents, read_table
from basketweave.runtime.staging import new_staging_path, written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon learned from the labels in `sf_dir`."""
    lexicon = jobs.toxicity_lexicon(spark, docs, sf_dir)
    return toxicity.drop_toxic(docs, lexicon, jobs.DECISION_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest doc_id."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id per cluster of texts linked by SimHash Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1,024-token sequence."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, staging each output in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), new_staging_path(spark, name))
    return docs
