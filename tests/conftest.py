"""Shared fixtures for the Spark session and test ledgers."""

import os
from pathlib import Path

import pytest

from ledgersift import Warehouse, scratch
from ledgersift.operators.joins import BROADCAST_LIMIT_CONF
from ledgersift.session import build_session
from tests import awkward
from tests.helpers import configured, write_ledger


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Retain enough history for tests to read completed stage metrics while other tests run many more stages.
        "spark.ui.retainedJobs": "5000",
        "spark.ui.retainedStages": "20000",
        # The tables are tiny, so compilation takes longer than execution.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins, so every join is planned as if both sides were large."""
    with configured(
        spark,
        {BROADCAST_LIMIT_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate losing all executors by dropping shuffle outputs and cached blocks after each checkpoint or spool."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def with_executor_loss(save_fn):
        def wrapper(rows, **metrics):
            result = save_fn(rows, **metrics)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    for name in ("checkpoint", "spool"):
        monkeypatch.setattr(scratch, name, with_executor_loss(getattr(scratch, name)))


@pytest.fixture(scope="session")
def small_ledger():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_ledger():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_ledger(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_ledger(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("empty"))
