from collections import Counter

import pytest

from meterflow.llm import queries
from meterflow.llm.mixing import SourceMixer, allocate_targets
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import make_prose


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"tiny": 10, "small": 110, "large": 880, "unwanted": 5}
    targets = allocate_targets(
        1_000, sizes, {"tiny": 3, "small": 1, "large": 1}, max_epochs=3
    )
    assert targets == {"tiny": 30, "small": 330, "large": 640, "unwanted": 0}


def test_default_weights_cycle_in_code_point_order_with_nulls_last():
    targets = queries.compute_default_targets({None: 70, "b": 70, "a": 70, "Z": 70})
    assert targets == {"Z": 40, "a": 80, "b": 120, None: 40}


def test_each_sample_corpus_source_meets_its_word_budget(
    spark, delivery, delivered_texts
):
    actual = queries.source_mix(spark, delivery).collect()
    word_counts = [
        (doc_id, len(brute_force.words(text))) for doc_id, text in delivered_texts
    ]
    assert sorted((row.doc_id, row.size) for row in actual) == word_counts
    for source, target in {(row.source, row.target) for row in actual}:
        rows = [row for row in actual if row.source == source]
        epochs = [row.taken / row.size for row in rows]
        assert sum(row.taken for row in rows) == pytest.approx(target, abs=0.5)
        assert max(epochs) <= min(3, min(epochs) + 1)
        assert sum(not epoch.is_integer() for epoch in epochs) <= 1


def test_sampled_mix_matches_plan_and_depends_only_on_seed(corpus):
    docs = corpus((k, make_prose(5 + k % 20, k), "en", f"s{k % 2}") for k in range(200))
    targets = {"s0": 333, "s1": 4_001}
    mixer = SourceMixer(docs)
    sampled_rows = collect_sorted_rows(mixer.draw(targets))
    word_counts = Counter()
    for doc_id, text, _, _, n_chars in sampled_rows:
        assert make_prose(5 + doc_id % 20, doc_id).startswith(text) and n_chars == len(
            text
        )
        word_counts[doc_id] += len(text.split())
    assert word_counts == Counter(
        dict(collect_sorted_rows(mixer.plan(targets), "doc_id", "taken"))
    )
    assert word_counts.total() == 4_334
    assert (
        collect_sorted_rows(SourceMixer(docs.repartition(3)).draw(targets))
        == sampled_rows
    )
    assert collect_sorted_rows(SourceMixer(docs, seed=1).draw(targets)) != sampled_rows


def test_truncation_preserves_whitespace(corpus):
    result_df = SourceMixer(corpus([(1, " a\n\nb\tc d")])).draw({"web": 6})
    assert collect_sorted_rows(result_df, "text") == [(" a\n\nb",), (" a\n\nb\tc d",)]


def test_plans_all_edge_case_rows_and_samples_non_blank_texts(odd_corpus):
    mixer = SourceMixer(odd_corpus)
    assert mixer.sizes == {None: 70, "books": 80, "web": 150_314}
    assert mixer.plan(mixer.sizes).filter("taken = size").count() == odd_corpus.count()
    assert collect_sorted_rows(mixer.draw(mixer.sizes)) == collect_sorted_rows(
        odd_corpus.filter("length(text) > 6")
    )


def test_rejects_too_many_sources(odd_corpus):
    with pytest.raises(ValueError, match="more than 2 sources"):
        SourceMixer(odd_corpus, max_sources=2)


def test_empty_corpus_returns_no_rows(corpus):
    assert (
        collect_sorted_rows(
            SourceMixer(corpus([])).plan(queries.compute_default_targets({}))
        )
        == []
    )
