from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from lossline.operators.slices import MAX_UNSLICED_ROWS_CONF
from lossline.operators.term_search import MAX_UNPRUNED_PRODUCTS_CONF
from lossline.runtime.bounded import BROADCAST_ROWS_SETTING
from lossline.runtime.session import build_session
from tests.helpers import connect_duckdb, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[2,2]",  # Two cores, and two attempts per task
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        # Use a time zone with daylight saving to check that no result depends on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("lossline tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session", autouse=True)
def default_fits(request, tmp_path_factory):
    """Start the slow model fits before the first test, if any test needs them. Yield the process and its output directory."""
    if not any("at_defaults" in test.fixturenames for test in request.session.items):
        yield None
        return
    output_dir = tmp_path_factory.mktemp("default-fits")
    command = [
        sys.executable,
        "-m",
        "tests.default_fits",
        get_data_dir("sf0.1"),
        str(output_dir),
    ]
    with subprocess.Popen(command, cwd=Path(__file__).parents[1]) as process:
        yield process, output_dir
        process.terminate()


@pytest.fixture(scope="session")
def at_defaults(spark, default_fits):
    """Wait for the slow model fits and return a function that reads a result by query name."""
    process, output_dir = default_fits
    assert process.wait() == 0
    return lambda query_name: spark.read.parquet(f"{output_dir}/{query_name}")


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths: slice every group, disable broadcasts and prune searches."""
    monkeypatch.setattr("lossline.operators.slices.SLICES_PER_CORE", 16)
    with session_settings(
        spark,
        {
            MAX_UNSLICED_ROWS_CONF: "0",
            BROADCAST_ROWS_SETTING: "0",
            MAX_UNPRUNED_PRODUCTS_CONF: "0",
        },
    ):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
