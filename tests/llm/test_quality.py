from base64 import b64encode
from pathlib import Path
from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq

import corpus_pipeline
from meterflow.llm import queries
from meterflow.llm.quality import (
    PROSE_BANDS,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_prose


def make_encoded_text(num_words: int) -> str:
    """Generate random base64 data as space-separated words."""
    rng = Random(num_words)
    return " ".join(b64encode(rng.randbytes(9)).decode() for _ in range(num_words))


def make_repetitive_text(num_lines: int) -> str:
    """Generate repetitive text with no duplicate word trigrams."""
    return "\n".join(f"{'=' * 40} entry{i}" for i in range(num_lines))


def make_gibberish(num_words: int, alphabet: str) -> str:
    """Generate words of random characters drawn from the given alphabet."""
    rng = Random(num_words)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 10))) for _ in range(num_words)
    )


def read_labelled_ids(folder: str | Path, quality: int) -> set[int]:
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {label["doc_id"] for label in labels if label["quality"] == quality}


def test_counts_match_brute_force_and_clean_documents_are_kept(
    spark, delivery, delivered_texts
):
    actual = collect_sorted_rows(queries.document_quality(spark, delivery))
    expected = [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in delivered_texts
    ]
    assert [row[:7] for row in actual] == expected
    assert not any(row[6] and row[7] for row in actual)
    # Most documents are unlabelled. The low-quality ones have a symbol-to-word ratio above 0.25.
    clean_rows = [row for row in actual if 4 * row[3] <= row[1]]
    assert read_labelled_ids(delivery, 1) <= {row[0] for row in clean_rows}
    assert sum(row[7] for row in clean_rows) >= 0.99 * sum(
        not row[6] for row in clean_rows
    )
    default_rows = collect_sorted_rows(
        evaluate_quality(queries.read_documents(spark, delivery))
    )
    assert sum(row[7] for row in default_rows) >= 0.99 * sum(
        not row[6] for row in default_rows
    )


def test_bands_reject_most_low_quality_documents_that_pass_base_checks(spark, delivery):
    base_passed_df = queries.document_quality(spark, delivery).filter("NOT base_failed")
    low_quality_ids = read_labelled_ids(delivery, 0)
    kept_flags = [
        kept
        for doc_id, kept in collect_sorted_rows(base_passed_df, "doc_id", "kept")
        if doc_id in low_quality_ids
    ]
    assert sum(kept_flags) < 0.25 * len(kept_flags)


def test_pipeline_drops_random_letters_and_hex_words(spark, corpus):
    alphabets = ascii_lowercase, "0123456789abcdef"
    texts = [
        make_gibberish(num_words, alphabet)
        for alphabet in alphabets
        for num_words in (400, 1_000, 20_000)
    ]
    docs_df = corpus(enumerate([make_prose(200), *texts]))
    assert collect_sorted_rows(
        corpus_pipeline.filter_quality(spark, docs_df, ""), "doc_id"
    ) == [(0,)]


def test_corpus_bands_match_bands_fitted_on_clean_sample(delivery):
    sample_dir = Path(delivery).with_name("sf0.1")
    clean_ids = read_labelled_ids(sample_dir, 1)
    docs = pq.read_table(sample_dir / "documents.parquet").to_pylist()
    assert (
        fit_bands(doc["text"] for doc in docs if doc["doc_id"] in clean_ids)
        == queries.CORPUS_BANDS
    )


def test_fit_bands_returns_defaults_when_sample_is_too_small():
    assert (
        fit_bands([]) == fit_bands(["", make_prose(10), make_prose(300)]) == PROSE_BANDS
    )


def test_low_quality_documents_get_expected_rejection_reason(corpus):
    cases = [(make_prose(num_words), None) for num_words in (50, 300, 5_000)]
    cases += [
        (make_encoded_text(num_words), "incompressible")
        for num_words in (60, 300, 5_000)
    ]
    cases += [
        (make_repetitive_text(num_lines), "repetitive") for num_lines in (30, 3_000)
    ]
    cases += [
        (make_prose(49), "too_short"),
        (f"{make_prose(30)} {make_prose(30)}", "repeated_words"),
    ]
    cases += [(f"{make_repetitive_text(200)} {make_encoded_text(800)}", "odd_chunks")]
    result_df = evaluate_quality(corpus(enumerate(text for text, _ in cases)))
    expected = [
        (doc_id, reason is None, reason) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept", "reason") == expected


def test_counts_match_hand_computed_values(corpus):
    result_df = evaluate_quality(corpus([(1, "a é <b>\n \n \na é <b>\na é <b> \nz")]))
    assert collect_sorted_rows(result_df)[0][:8] == (1, 10, 16, 6, 1, 9, True, False)


def test_edge_case_rows_are_evaluated_independently(odd_corpus):
    expected = [
        (doc_id, *brute_force.quality_counts(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [row[:7] for row in collect_sorted_rows(evaluate_quality(odd_corpus))], expected
    )
    assert collect_sorted_rows(drop_low_quality(odd_corpus)) == collect_sorted_rows(
        odd_corpus.filter("length(text) > 99")
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert collect_sorted_rows(evaluate_quality(corpus([]))) == []
