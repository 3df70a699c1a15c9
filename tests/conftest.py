import os
from pathlib import Path

import pytest

from jobmill.session import build_session
from jobmill.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import FolderTables, get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Dfile.encoding=UTF-8 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
    }
    session = build_session("jobmill-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def out(spark, tmp_path):
    """Return an empty output warehouse in a temporary directory."""
    return Warehouse(spark, tmp_path / "out")


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan_and_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_and_write))
    return plans


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return FolderTables(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return FolderTables(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return FolderTables(
        write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return FolderTables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def bare(tmp_path_factory):
    """Return a minimal dataset of one job and one posting with no usable training data."""
    row = {"posting_id": 1, "url": "a", "title": "?", "description": "?"}
    return FolderTables(
        write_tables(tmp_path_factory.mktemp("bare"), jobs=[row], raw_postings=[row])
    )
