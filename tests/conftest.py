"""Spark session and input fixtures shared by all tests."""

import os
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from alarmsieve.plans.inputs import load_saved_bundle
from alarmsieve.runtime import create_local_dataframe, session_builder
from alarmsieve.schemas import TABLES
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run each code path only a few times, so using just the C1 JIT compiler is faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        session_builder("tests").master("local[8]").config(map=options).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, model_from=small_dir)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    """A data folder in which every table except the saved model is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        rows = pq.read_table(f"{small_dir}/{name}.parquet")
        pq.write_table(
            rows if name == "saved_model" else rows[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def bundle(spark, small_dir):
    return load_saved_bundle(spark, small_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def folder(tmp_path):
    """Return an output path where neither the folder nor its parent exists yet."""
    return str(tmp_path / "new" / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    with ExitStack() as stack:

        def set_conf(settings):
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield set_conf
