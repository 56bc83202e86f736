"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_finished(frame: DataFrame, path: str, *layout: str) -> None:
    """Write a new Parquet table partitioned by `layout`, with a `_SUCCESS` marker on commit."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(list(layout)).parquet(path)


def list_committed_folders(
    spark: SparkSession, parent: str, last_table: str | None = None
) -> list[str]:
    """Return the sorted names of the folders in `parent` that `write_finished` has committed.

    For folders containing multiple tables, `last_table` names the one written last.
    """
    marker_suffix = f"/{last_table}/_SUCCESS" if last_table else "/_SUCCESS"
    fs, pattern = _get_filesystem_and_path(spark, f"{parent}/*{marker_suffix}")
    marker_paths = (
        status.getPath().toString() for status in fs.globStatus(pattern) or []
    )
    return sorted(
        path.removesuffix(marker_suffix).rsplit("/", 1)[1] for path in marker_paths
    )
