from collections.abc import Callable
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(spark) -> Callable[..., DataFrame]:
    return partial(documents, spark)


@pytest.fixture(scope="session")
def odd_corpus(corpus) -> DataFrame:
    return with_conflicting_columns(corpus(EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def delivered(delivery) -> list[dict]:
    return pq.read_table(f"{delivery}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def delivered_texts(delivered) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in delivered]
