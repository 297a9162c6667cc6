from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterflow.llm import frames
from meterflow.llm.words import (
    CHUNK_BYTES,
    split_words,
    iter_text_chunks,
    extract_words,
)
from tests.compare import collect_sorted_rows
from tests.llm import brute_force


def test_jvm_and_python_word_splitting_match_regardless_of_chunking(odd_corpus):
    table = (
        frames.select_id_and_text(odd_corpus)
        .withColumn("words", extract_words("text"))
        .toArrow()
    )
    expected = [brute_force.words(text) for text in table["text"].to_pylist()]
    assert table["words"].to_pylist() == expected

    chunks = [
        split_words(chunk["text"])
        for chunk in iter_text_chunks(table.to_batches(), 500)
    ]
    assert [count for words in chunks for count in words.counts] == list(
        map(len, expected)
    )
    decoded = [
        word
        for words in chunks
        for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    assert decoded == [word for doc_words in expected for word in doc_words]


def test_prefix_sums_are_correct_across_ranges_and_task_retries(spark):
    @F.udf("long", useArrow=False)
    def fail_first_attempt(value: int) -> int:
        if value == 77 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return value

    range_id = frames.range_number(F.col("id"), [10, 10, 50, 51])
    df = spark.range(100).withColumns(
        {
            "series": F.col("id") % 2,
            "range": range_id,
            "weight": fail_first_attempt("id"),
        }
    )
    result_df = frames.prefix_sums(df, frames.range_offsets(df), ["id"])
    expected = [
        n for start in (0, 1) for n in accumulate(range(start, 98, 2), initial=0)
    ]
    assert [
        row[2] for row in collect_sorted_rows(result_df, "series", "id", "before")
    ] == expected


def test_materialized_result_is_readable_after_intermediate_files_are_deleted(spark):
    files = []

    def build():
        intermediate_df = frames.stored(spark.range(3))
        files.extend(
            Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in files)
        return intermediate_df

    assert collect_sorted_rows(frames.materialize_result(spark, build)) == [
        (0,),
        (1,),
        (2,),
    ]
    assert files and not any(file.exists() for file in files)


def test_materialization_limits_arrow_batch_size_and_restores_session_config(spark):
    def count_batch_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    original_conf = spark.conf.getAll
    text_bytes = 10_000
    df = spark.range(0, 2_000, 1, 1).select(
        F.repeat(F.lit("x"), text_bytes).alias("text")
    )
    batch_sizes = [
        n
        for (n,) in collect_sorted_rows(
            frames.stored(df.mapInArrow(count_batch_rows, "rows long"))
        )
    ]
    assert sum(batch_sizes) == 2_000
    assert (max(batch_sizes) - 1) * text_bytes <= CHUNK_BYTES
    assert spark.conf.getAll == original_conf
