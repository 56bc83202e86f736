"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime.files import is_file

RECEIPT_FIELDS = (
    "customer_id bigint, store_id bigint, bought_at timestamp, groceries array<string>"
)

SCHEMAS = {
    "baskets": (
        "basket_id bigint, customer_id bigint, store_id bigint, bought_at timestamp, "
        "uploaded_at timestamp, groceries array<string>"
    ),
    "basket_corrections": (
        "correction_id bigint, basket_id bigint, corrected_at timestamp, kind string, "
        + RECEIPT_FIELDS
    ),
    "product_categories": "product string, categories array<string>",
    "category_changes": (
        "change_id bigint, product string, changed_at timestamp, kind string, "
        "categories array<string>"
    ),
    "cardholders": "customer_id bigint, store_id bigint, opted_out boolean",
    "store_gaps": "store_id bigint, product string",
    "offers": (
        "offer_id bigint, customer_id bigint, product string, shown_at timestamp, "
        "channel string, discount_pct int, score double, accepted boolean"
    ),
    "basket_lines": "file_name string, byte_offset bigint, line_text string",
    "category_lines": "line_no bigint, line_text string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string, p_type string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table defined in `SCHEMAS` as a file stream."""
    path = get_table_path(data_dir, name)
    if is_file(spark, path):
        # File streams require a directory or a glob, so match a single file with a glob pattern.
        path = get_table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
