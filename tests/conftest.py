import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stewardlens.session import build_session
from stewardlens.sources.relations import Relation
from tests import awkward, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """SparkSession in a non-UTC time zone with daylight saving, since results must not depend on the time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def company() -> str:
    """Path to a complete set of data platform tables at scale factor 0.01."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_company() -> str:
    """Path to a dataset ten times the size of `company`, large enough to evaluate models and estimates."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_company(spark, tmp_path_factory) -> str:
    """Path to a small dataset with many nulls, ties, duplicates and boundary values."""
    return rows.write_source_tables(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_company(spark, tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return rows.write_source_tables(
        tmp_path_factory.mktemp("empty"),
        [(relation, []) for relation, _ in awkward.tables(1)],
    )


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a relation's DataFrame from dicts; omitted columns are null."""

    def create_dataframe(relation: Relation, *records: dict) -> DataFrame:
        return spark.createDataFrame(
            rows.arrow_table(relation, records), rows.spark_schema(relation)
        )

    return create_dataframe


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
