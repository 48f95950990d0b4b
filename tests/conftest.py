"""Shared fixtures for the Spark session and test data directories."""

import pytest

from coursewatch.session import get_spark_session
from coursewatch.storage.folders import Folder
from tests import samples
from tests.support import get_sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a non-UTC time zone whose Python workers start without the package."""
    work_dir = tmp_path_factory.mktemp("spark")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(work_dir)
        session = get_spark_session(
            {
                "spark.master": "local[*]",
                "spark.driver.memory": "4g",
                "spark.checkpoint.dir": str(work_dir / "shared"),
                "spark.sql.shuffle.partitions": "2",
                "spark.sql.session.timeZone": "America/Los_Angeles",
            }
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def course_dir():
    """A small but complete sample course dataset."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory):
    """Edge-case rows plus a majority of synthetic users whose early activity predicts the label."""
    return write_data_dir(
        tmp_path_factory.mktemp("planted"),
        **samples.make_edge_case_dataset(planted=400)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark, tmp_path):
    return Folder(spark, str(tmp_path / "output"))
