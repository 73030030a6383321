from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import get_sample_tables_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A large, fractional-hour UTC offset exposes any dependence on local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        # Codegen dominates the runtime of small jobs, so cache and share the compiled code.
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def small_tables():
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_sample_tables_dir("sf0.01")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
