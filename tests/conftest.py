from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cohortline.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return str(data_dir)
