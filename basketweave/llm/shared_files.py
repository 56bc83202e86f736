"""File I/O for tasks, on storage shared by all executors."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify `path` using Spark's Hadoop configuration, so tasks can resolve it too."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def is_mounted(path: str) -> bool:
    """Return whether `path` is on a mounted file system and can therefore be memory-mapped."""
    return path.startswith(("/", "file:"))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if is_mounted(path):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    # The s3a:// and s3n:// schemes are Hadoop-specific; PyArrow expects s3://.
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def save_arrays(path: str, **arrays: np.ndarray) -> None:
    """Save one-dimensional arrays to a single Arrow file.

    The write is atomic, so failed or duplicate task attempts are safe.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir, filename = posixpath.split(fs_path)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(a)], a) for key, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
    filesystem.move(temp_path, fs_path)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """Load arrays written by `save_arrays`, memory-mapping them if the file system is mounted."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def save_model(
    spark: SparkSession, path: str, metadata: Any, **arrays: np.ndarray
) -> None:
    """Save JSON-encoded `metadata` and arrays of any shape to a new file."""
    filesystem, fs_path = _resolve_filesystem(path := qualify_path(spark, path))
    if filesystem.get_file_info(fs_path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already.")
    header = json.dumps(
        [metadata, {name: array.shape for name, array in arrays.items()}]
    )
    flat_arrays = {name: array.ravel() for name, array in arrays.items()}
    save_arrays(path, header=np.frombuffer(header.encode(), np.uint8), **flat_arrays)


def load_model(spark: SparkSession, path: str) -> tuple[Any, dict[str, np.ndarray]]:
    """Load the metadata and arrays written by `save_model`. No code in the file is executed."""
    arrays = map_arrays(qualify_path(spark, path))
    metadata, shapes = json.loads(arrays["header"].tobytes())
    return metadata, {
        name: arrays[name].reshape(shape).copy() for name, shape in shapes.items()
    }


def read_parquet_batches(folder: str, batch_size: int) -> Iterator[pa.RecordBatch]:
    """Read the Parquet table Spark wrote to `folder` in batches of up to `batch_size` rows."""
    filesystem, fs_path = _resolve_filesystem(folder)
    for path in sorted(
        info.path for info in filesystem.get_file_info(fs.FileSelector(fs_path))
    ):
        if path.endswith(".parquet"):
            with pq.ParquetFile(
                path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
            ) as file:
                yield from file.iter_batches(batch_size, use_threads=False)
