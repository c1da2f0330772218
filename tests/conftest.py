from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.sinks.store import Store
from tests.awkward import write_awkward_tables, write_empty_tables
from tests.columns import check_columns_of_all_jobs
from tests.model import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="mixed",
        help="the data to check jobs on: folders under TEST_DATA_DIR, awkward, empty, or mixed (awkward and sf0.01)",
    )


def pytest_configure():
    check_columns_of_all_jobs()


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a fractional-hour UTC offset to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    builders = {
        "awkward": write_awkward_tables,
        "empty": write_empty_tables,
        "mixed": partial(write_awkward_tables, recorded=data_root / "sf0.01"),
    }
    if request.param not in builders:
        return Tables(data_root / request.param)
    tables_dir = tmp_path_factory.mktemp(request.param)
    builders[request.param](tables_dir)
    return Tables(tables_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def many_tasks(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store.at(spark, str(tmp_path / "store"))
