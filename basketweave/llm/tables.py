"""Readers for the corpus tables in a data directory.

The tables are `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `pages` (page_id, url, ...).
"""

from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime.files import is_file
from basketweave.sources.tables import get_table_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`. A single file may be one row group, so repartition it to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        is_file(spark, get_table_path(data_dir, "documents"))
        and docs.rdd.getNumPartitions() < parallelism
    ):
        return docs.repartition(parallelism)
    return docs
