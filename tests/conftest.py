import os

import pytest
from pyspark.sql import SparkSession

from playframe.session import build_session
from tests.made_up import write_tables
from tests.messy_league import generate_messy_league


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("*", {"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_league(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
