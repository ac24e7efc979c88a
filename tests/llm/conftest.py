import pytest
from pyspark.sql import DataFrame

from starloom.runtime.scratch import materialize
from tests.llm.corpus import Doc, create_documents_df, edge_case_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[Doc]:
    return edge_case_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows) -> DataFrame:
    return materialize(create_documents_df(spark, odd_rows), "odd-documents")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return materialize(create_documents_df(spark, []), "no-documents")
