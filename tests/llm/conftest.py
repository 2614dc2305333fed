import pytest
from pyspark.sql import DataFrame

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """`corpora.EDGE_CASE_ROWS` with extra columns whose names conflict with the operators' own columns."""
    return corpora.documents(spark, corpora.EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return corpora.documents(spark, [])
