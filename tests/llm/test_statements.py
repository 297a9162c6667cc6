"""Compare the deduplication queries with their reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterflow.llm import queries, statements
from tests.llm.corpus import replace_words, make_prose

CASES = {
    "near_duplicates": (
        queries.near_duplicate_documents,
        statements.NEAR_DUPLICATE_DOCUMENTS,
    ),
    "passages": (queries.repeated_passages, statements.REPEATED_PASSAGES),
}
BASE_TEXT = make_prose(120, 5)
# Each text is a near-duplicate of the previous one, but the first and last are dissimilar.
NEAR_DUPLICATE_CHAIN = [
    replace_words(BASE_TEXT, *range(5, 20 * steps, 10)) for steps in range(4)
]
EDGE_TEXTS = [
    None,
    "",
    " \n",
    "Two Words",
    "two\twords",
    "É",
    "é",
    BASE_TEXT.upper(),
    *NEAR_DUPLICATE_CHAIN,
]


@pytest.mark.parametrize("query, statement", CASES.values(), ids=CASES)
def test_dedup_query_matches_reference_sql(
    spark, delivered_texts, tmp_path, query, statement
):
    ids, texts = zip(*enumerate(EDGE_TEXTS, start=-len(EDGE_TEXTS)), *delivered_texts)
    documents = pa.table({"doc_id": ids, "text": texts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    with duckdb.connect() as connection:
        expected = pa.table(connection.register("documents", documents).sql(statement))

    actual = query(spark, str(tmp_path)).toArrow()
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )
