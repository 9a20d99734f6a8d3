import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
