import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from texts; ids count from 0. It has columns whose
    names the operators also use for results."""

    def build(texts: list, **more) -> DataFrame:
        rows = [(k, text, k % 3, "x") for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, n_words long, kept string").repartition(3)

    return build
