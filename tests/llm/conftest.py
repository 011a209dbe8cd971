import pyarrow.parquet as pq
import pytest

from tests.llm.samples import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus(realistic_folder):
    """Load the realistic dataset's documents as a list of dictionaries."""
    return pq.read_table(f"{realistic_folder}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS_SCHEMA)
