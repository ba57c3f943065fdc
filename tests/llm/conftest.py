from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fundtide.llm.queries import BYTE_VOCABULARY
from fundtide.llm.tokenizing import Vocabulary
from tests.building import configured


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(BYTE_VOCABULARY)


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that groups, files and shards span multiple batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        yield
