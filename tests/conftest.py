"""Fixtures for a shared Spark session, a fresh warehouse per test, and dataset directories."""

import os
from pathlib import Path

import pytest

import seamline
from seamline.cluster.session import build_session
from seamline.sources.datasets import SCHEMAS
from seamline.sources.warehouse import Warehouse
from tests.awkward_data import make_edge_case_datasets
from tests.support import sample_dir, write_datasets


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create the Spark session in a time zone with DST, which must not affect wall-clock results."""
    project_root = str(Path(seamline.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [project_root, os.environ.get("PYTHONPATH")])
    )
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("awkward"), make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture(scope="session", params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
