import re

import pytest

import corpus_pipeline
from meterflow.llm import frames, queries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import replace_words, make_prose


def run_pipeline(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_stage_processes_previous_stage_output(spark, corpus):
    # This is a dummy password for testing.
    text_with_secret = f"{make_prose(199, 2)} password=hunter22"
    rows = [
        (1, make_prose(200), "en", "a"),
        (2, replace_words(make_prose(200), 7), "en", "a"),
        (3, "spam " * 99),
    ]
    docs = corpus(
        [*rows, (4, make_prose(200, 1), "en", "a"), (5, text_with_secret, "en", "b")]
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            frames.stored(stage(spark, results[-1] if results else docs, ""))
        )
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (2,), (4,), (5,)]
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id")
        == collect_sorted_rows(redacted_df, "doc_id")
        == [(1,), (4,), (5,)]
    )
    redacted_text = text_with_secret.replace("hunter22", "[SECRET]")
    assert (
        collect_sorted_rows(mixed_df.where("source = 'b'"), "text")
        == [(redacted_text,)] * 2
    )
    assert mixed_df.where("source = 'a'").count() == 1
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )
    assert packed_df.select("sequence_id").distinct().count() == 1


def test_pipeline_handles_edge_case_rows(spark, odd_corpus, tmp_path):
    packed_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            run_pipeline(spark, odd_corpus, tmp_path), "doc_id"
        )
    }
    assert {6, 2**62} <= packed_ids <= {4, 6, 2**62, None}


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    assert collect_sorted_rows(run_pipeline(spark, corpus([]), tmp_path)) == []


@pytest.mark.parametrize(
    "query",
    [queries.document_licenses, queries.document_shards, queries.document_secrets],
)
def test_scan_queries_run_entirely_in_jvm(spark, delivery, query, monkeypatch, capsys):
    original_materialize = frames.materialize

    def explain_and_materialize(df, output_dir):
        df.explain()
        return original_materialize(df, output_dir)

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    query(spark, delivery).explain()
    plans = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
