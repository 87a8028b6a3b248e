"""Shared fixtures for the Spark session and test data directories."""

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from scoopflow.plans.order_files import branches
from scoopflow.session import get_session
from scoopflow.sources.store import Store, create_dry_run_store
from tests import awkward
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory) -> str:
    """Return a data directory with the smallest sample tables plus the edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"), awkward.tables(), sample_dir("sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory with only the edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture
def store(spark, awkward_dir) -> Store:
    """Create a writable store seeded with the edge-case rows."""
    return create_dry_run_store(spark, awkward_dir)


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that Hadoop can resolve but Python cannot."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/mounted"


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def saved_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plans of checkpoints and Parquet writes, which a result's plan omits."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df: Callable) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    return plans
