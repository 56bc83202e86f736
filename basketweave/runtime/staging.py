"""Materialize intermediate results, track their sizes and decide whether to broadcast them.

Reused results are checkpointed to shared storage, so an executor failure loses only its running
tasks. Every broadcast in the library goes through `Measured`, which tracks the observed size of
its table. Tables over the broadcast limit fall back to a shuffle.
"""

import pickle
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any, TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_SETTING = "spark.basketweave.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Bytes per numeric value in table size estimates.
NUMBER_BYTES = 8

# A checkpoint inherits its plan's size estimate, which every self-join squares. Iterative jobs
# therefore write to Parquet at this interval to reset Spark's size statistics.
CHECKPOINT_INTERVAL = 5

Value = TypeVar("Value")

_active_broadcasts: ContextVar[list[Broadcast]] = ContextVar("shipped")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with SparkContext._lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir is not None and (
            current_dir is None or not _is_direct_child(current_dir, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketweave-"))
        elif current_dir is None:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        return sc.getCheckpointDir()


def _is_direct_child(path: str, folder: str) -> bool:
    parent = posixpath.dirname(urlparse(path).path)
    return parent.endswith(posixpath.normpath(urlparse(folder).path or "/"))


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to shared storage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def pinned(frame: DataFrame) -> DataFrame:
    """Keep a file scan's partitioning stable across actions without materializing any rows.

    Spark would otherwise recompute the file splits for each action from the current core count.
    """
    spark, jdf = frame.sparkSession, frame._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(internal_rdd, jdf.schema(), False),
        spark,
    )


def written(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write `frame` as a new Parquet table, by default to a staging path, and read it back."""
    spark = frame.sparkSession
    path = path or new_staging_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@dataclass(frozen=True)
class Measured:
    """A materialized table with its row count, uncompressed size and any extra aggregates."""

    frame: DataFrame
    rows: int
    size_bytes: int
    totals: Mapping[str, Any]
    column_bytes: Mapping[str, int] | None = None

    @classmethod
    def from_arrow(cls, spark: SparkSession, table: pa.Table) -> "Measured":
        """Create an instance from an Arrow table on the driver."""
        return cls(spark.createDataFrame(table), table.num_rows, table.nbytes, {})

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.size_bytes <= get_broadcast_limit(self.frame.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The table as a join input: broadcast if small, shuffled otherwise."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    @property
    def compact(self) -> DataFrame:
        """The table, coalesced to one partition if small so grouping or sorting won't shuffle."""
        return self.frame.coalesce(1) if self.is_small else self.frame

    def select(self, *columns: str) -> "Measured":
        """Select columns, optionally aliased with AS, and narrow the size estimate if possible."""
        frame = self.frame.selectExpr(*columns)
        sizes = [
            (self.column_bytes or {}).get(column.partition(" AS ")[0])
            for column in columns
        ]
        if None in sizes:
            return Measured(frame, self.rows, self.size_bytes, self.totals)
        names = (column.rpartition(" AS ")[2] for column in columns)
        return Measured(
            frame, self.rows, sum(sizes), self.totals, dict(zip(names, sizes))
        )

    def where(self, condition: str) -> "Measured":
        """Filter rows, keeping the original row count and size as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def union(self, other: "Measured") -> "Measured":
        """Union the two tables, discarding their `totals`."""
        frame = self.frame.union(other.frame)
        return Measured(
            frame, self.rows + other.rows, self.size_bytes + other.size_bytes, {}
        )

    def bounding(
        self, derived_df: DataFrame, copies: int = 1, added_bytes: int = 0
    ) -> "Measured":
        """Bound a derived table's size, materializing it only if it may be too large to broadcast.

        Each source row may produce at most `copies` rows of `derived_df`, each at most
        `added_bytes` wider. Use `materialize` when no such bound is known.
        """
        size_bytes = copies * (self.size_bytes + self.rows * added_bytes)
        upper_bound = Measured(derived_df, copies * self.rows, size_bytes, self.totals)
        return upper_bound if upper_bound.is_small else materialize(derived_df)

    def lookup_of(
        self, derived_df: DataFrame, copies: int = 1, added_bytes: int = 0
    ) -> DataFrame:
        """Return the result of `bounding` as a join input, broadcast if small."""
        return self.bounding(derived_df, copies, added_bytes).lookup

    def fetch(self) -> pa.Table:
        """Collect a small table to the driver as Arrow, for building a broadcast value."""
        if not self.is_small:
            raise ValueError(
                f"A table of {self.size_bytes} bytes is too large to broadcast."
            )
        return self.frame.toArrow()


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimate_bytes_sql("element", data_type.elementType)
        if element_size == "8L":
            return f"(8L + 8L * coalesce(array_size({expr}), 0))"
        return f"coalesce(aggregate({expr}, 8L, (bytes, element) -> bytes + {element_size}), 8L)"
    return "8L"


def materialize(
    frame: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpointed,
    **totals: Column,
) -> Measured:
    """Materialize `frame`, observing its size and the aggregates in `totals` in the same pass."""
    observation = Observation()
    sizes = (
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    observed_df = frame.observe(
        observation,
        F.expr("count(*) AS _rows"),
        F.expr(
            f"array({', '.join(f'coalesce(sum({size}), 0L)' for size in sizes)}) AS _bytes"
        ),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    materialized_df = store(observed_df)
    metrics = observation.get
    row_count, sizes = metrics.pop("_rows"), metrics.pop("_bytes")
    return Measured(
        materialized_df, row_count, sum(sizes), metrics, dict(zip(frame.columns, sizes))
    )


def iterate_until(
    initial_df: DataFrame,
    step: Callable[[Measured], DataFrame],
    until: Callable[[Measured], bool],
    **totals: Column,
) -> Measured:
    """Apply `step` until `until` is true, truncating lineage and observing `totals` each time."""
    state = materialize(initial_df, **totals)
    iteration = 0
    while not until(state):
        iteration += 1
        store = checkpointed if iteration % CHECKPOINT_INTERVAL else written
        state = materialize(step(state), store, **totals)
    return state


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value built from `Measured.fetch` and return a getter for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    _active_broadcasts.get([]).append(broadcast)
    return lambda: pickle.loads(broadcast.value)


@contextmanager
def releasing_broadcasts() -> Iterator[None]:
    """Destroy this context's broadcasts on exit. DataFrames built inside must not be used after."""
    token = _active_broadcasts.set(broadcasts := [])
    try:
        yield
    finally:
        _active_broadcasts.reset(token)
        for broadcast in broadcasts:
            broadcast.destroy()
