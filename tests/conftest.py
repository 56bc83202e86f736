"""Shared fixtures for the local Spark session and test datasets."""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from basketweave.runtime.session import build_session
from basketweave.runtime.staging import BROADCAST_LIMIT_SETTING
from tests.shops import odd_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler; it isn't worth the overhead for many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins by treating every table as over the size threshold."""
    configure(BROADCAST_LIMIT_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def without_slow_operators(spark, monkeypatch):
    """Fail on Cartesian products, nested loop joins or row-at-a-time Python UDFs.

    Plans are checked when a DataFrame is checkpointed, collected to Arrow or written to Parquet.
    """

    def with_plan_check(action, get_df):
        def wrapper(instance, *args, **kwargs):
            plan = get_df(instance)._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            )
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(1))
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            df_class, name, with_plan_check(getattr(df_class, name), lambda df: df)
        )
    checked_write = with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df)
    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Return the path to a small dataset with nulls, duplicates, ties and boundary values."""
    return write_dataset(tmp_path_factory.mktemp("odd-shop"), **odd_tables())


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to a sample dataset with enough signal to train models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
