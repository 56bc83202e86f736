"""Read baskets and product categories from headerless UTF-8 text files.

A basket line contains comma-separated products: `milk, bread, butter`.
A category line contains a product and its category path: `butter, Dairy/Spreads/Salted`.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    conv,
    count_if,
    expr,
    get,
    lit,
    md5,
    rtrim,
    split,
    substring,
    when,
)

from basketweave.functions.categories import class_and_subclass, is_valid_path
from basketweave.functions.text import split_stripped, strip_blanks
from basketweave.operators.ordering import index_sorted_runs, with_row_index
from basketweave.runtime.staging import materialize, pinned

logger = logging.getLogger(__name__)


def parse_groceries(line: Column) -> Column:
    """Split a basket line into non-empty items, preserving order and duplicates."""
    return array_remove(split_stripped(line, ","), "")


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read a basket file or directory as (basket_id, groceries).

    Every line is a basket, including blank lines. IDs are sequential from 0, with files ordered by
    name. Large files are read as parallel splits whose line counts are computed first, so the lines
    themselves are never shuffled or persisted.
    """
    lines = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path AS file_url",
        "_metadata.file_block_start AS block_start",
    )
    file_path = expr("url_decode(replace(file_url, '+', '%2B'))")
    indexed_lines = index_sorted_runs(
        lines,
        ["file_url", "block_start"],
        "basket_id",
        [file_path, "block_start"],
        hold=pinned,
    )
    return indexed_lines.select(
        "basket_id", parse_groceries(col("value")).alias("groceries")
    )


def stream_baskets(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read basket files arriving in `input_dir` as a stream with a groceries column."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir
    )
    return lines.select(parse_groceries(col("value")).alias("groceries"))


def assign_basket_ids(lines: DataFrame) -> DataFrame:
    """Assign basket IDs ordered by file_name and byte_offset, matching `read_baskets`."""
    return with_row_index(lines, ["file_name", "byte_offset"], "basket_id")


def with_customer_ids(
    baskets: DataFrame, num_customers: int = 1000, seed: int = 42
) -> DataFrame:
    """Assign uniformly distributed, zero-based customer IDs to anonymous baskets.

    The customer ID is a hash of the basket ID and the seed, so it is deterministic across stages
    and task retries.
    """
    digest = md5(concat_ws(":", "basket_id", lit(seed)))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return baskets.withColumn("customer_id", (hash_value % num_customers).cast("int"))


def parse_category_lines(lines: DataFrame) -> DataFrame:
    """Parse line_text into product, categories, class, subclass and status columns.

    The status is 'malformed' if the comma or product is missing, 'uncategorized' without a valid
    class and subclass, and 'kept' otherwise. Fields after the category path are ignored.
    """
    fields = split("line_text", ",")
    category_path = rtrim(get(fields, 1), lit("/"))
    status = (
        when(col("categories").isNull() | (col("product") == ""), "malformed")
        .when(is_valid_path("categories"), "kept")
        .otherwise("uncategorized")
    )
    return lines.select(
        "line_text",
        strip_blanks(get(fields, 0)).alias("product"),
        split_stripped(category_path, "/").alias("categories"),
    ).select("*", *class_and_subclass("categories"), status.alias("status"))


@dataclass(frozen=True)
class CategoryFile:
    """Valid (product, categories, class, subclass) rows and counts of dropped lines."""

    categories: DataFrame
    malformed_lines: int
    uncategorized_lines: int


def read_categories(spark: SparkSession, path: str) -> CategoryFile:
    """Read a category file. Invalid lines are dropped and counted; they never fail the job."""
    lines = materialize(
        parse_category_lines(spark.read.text(path).toDF("line_text")).drop("line_text"),
        malformed_lines=count_if(col("status") == "malformed"),
        uncategorized_lines=count_if(col("status") == "uncategorized"),
    )
    result = CategoryFile(
        lines.frame.where("status = 'kept'").drop("status"), **lines.totals
    )
    if result.malformed_lines:
        logger.warning("Dropped %d malformed lines of %s", result.malformed_lines, path)
    return result
