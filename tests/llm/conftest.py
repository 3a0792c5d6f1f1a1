from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerwind.sources.datasets import read_dataset
from tests.llm.samples import make_documents_df


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_rows(spark: SparkSession, small_dir: str) -> list[tuple[int, str]]:
    """Return the (doc_id, text) rows of the smallest sample corpus."""
    return [
        tuple(row)
        for row in read_dataset(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
