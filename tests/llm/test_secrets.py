"""Tests for secret detection and redaction. All passwords, keys and tokens are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import queries
from meterflow.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    drop_significant_tokens,
)
from meterflow.llm.secrets import RANDOM, find_secrets, redact_secrets
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS

HEX = "9f86d081884c7d659a2feaa0c55ad015"
NON_RANDOM_TOKENS = [
    "donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "usr/local/share/applications",
    "state-of-the-art-language-model",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aB3aB3aB3aB3aB3aB3aB3aB3",
    "-" * 40,
]


def random_token(encoding: str, length: int, seed: int) -> str:
    return "".join(Random(f"{encoding}{seed}").choices(ALPHABETS[encoding], k=length))


def test_secrets_in_delivered_corpus_match_brute_force(
    spark, delivery, delivered_texts
):
    actual = collect_sorted_rows(queries.document_secrets(spark, delivery))
    assert any(row[1] for row in actual)
    for row, (doc_id, text) in zip(actual, delivered_texts, strict=True):
        spans = brute_force.find_known_secrets(text)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row[:5] == (
            doc_id,
            *counts,
            brute_force.sha256(",".join(formatted_spans)),
        )
        assert set(formatted_spans) <= set(row[5].split(","))


def test_known_patterns_match_brute_force_on_edge_case_text(corpus):
    fragments = ["token", "API_Key", "ſecret", ":", "=", " ", '"', "😀", "\n"]
    fragments += ["abc", "AKIA", "B7" * 8, HEX]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [
        "token: token :abcdefg",
        HEX[:23],
        HEX[:24],
        f"{LONG_TEXT} passwd='hunter2'",
    ]
    for row in find_secrets(corpus(enumerate(texts))).collect():
        known_spans = [tuple(span) for span in row.spans if span.kind != RANDOM]
        assert known_spans == brute_force.find_known_secrets(texts[row.doc_id])


def test_reports_full_assignment_but_redacts_only_value(corpus):
    docs_df = corpus([(1, f'😀 Token = "{HEX}" passwd: short')])
    spans = find_secrets(docs_df).first().spans
    assert [span for span in spans if span.kind != RANDOM] == [
        ("assign", 2, 43),
        ("hex", 11, 43),
    ]
    assert collect_sorted_rows(redact_secrets(docs_df), "text") == [
        ('😀 Token = "[SECRET]" passwd: short',)
    ]


def test_detects_random_tokens_in_all_encodings_and_ignores_structured_tokens(corpus):
    keys = [
        random_token(encoding, 24 + seed, seed)
        for encoding in ALPHABETS
        for seed in range(40)
    ]
    texts = enumerate(f"é {token}." for token in keys + NON_RANDOM_TOKENS)
    spans_df = find_secrets(corpus(texts)).select("doc_id", F.inline("spans"))
    detected = set(
        collect_sorted_rows(
            spans_df.filter(spans_df.kind == RANDOM), "doc_id", "start", "end"
        )
    )
    assert detected <= {(doc_id, 2, 2 + len(key)) for doc_id, key in enumerate(keys)}
    assert len(detected) >= 0.98 * len(keys)


@pytest.mark.parametrize("encoding, joint", [("base62", ""), ("base64url", "_")])
def test_detects_keys_among_many_identifiers_of_similar_length(corpus, encoding, joint):
    words = "Session Factory Request Handler Service Manager Element Context Message Network".split()
    identifiers = [joint.join(parts) for parts in product(words, repeat=4)]
    keys = [random_token(encoding, 24 + seed % 8, seed) for seed in range(500)]
    spans_df = find_secrets(corpus(enumerate(keys + identifiers))).select(
        "doc_id", F.inline("spans")
    )
    detected_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            spans_df.filter(spans_df.kind == RANDOM), "doc_id"
        )
    ]
    true_positives = sum(doc_id < len(keys) for doc_id in detected_ids)
    assert true_positives >= 0.99 * len(keys)
    assert len(detected_ids) - true_positives <= 0.01 * len(identifiers)


def test_p_values_are_near_uniform_for_random_tokens_and_small_for_biased_tokens(
    corpus,
):
    biased_tokens = {"p_symbols": "0f07" * 16, "p_classes": "0918273645" * 7}
    biased_tokens |= {
        "p_runs": "08192a3b4c5d6e7f" * 4,
        "p_serial": "".join(sorted(HEX * 2)),
    }
    tokens = [
        *biased_tokens.values(),
        *(random_token("base64", 65, seed) for seed in range(600)),
    ]
    p_values_df = run_randomness_tests(
        corpus(enumerate(tokens)).select(F.col("text").alias("token"))
    )
    rows_by_token = {row.token: row for row in p_values_df.collect()}
    assert all(
        rows_by_token.pop(token)[column] < 1e-6
        for column, token in biased_tokens.items()
    )
    for column in [*biased_tokens, "p_value"]:
        assert (
            0.04 < np.mean([row[column] < 0.1 for row in rows_by_token.values()]) < 0.16
        )


def test_benjamini_hochberg_is_applied_per_token_length(spark):
    p_values = {20: [0.001, 0.028, 0.029, 0.039, 0.5], 80: [0.029, 0.2, 0.4, 0.6, 0.8]}
    rows = [
        ("0" * length, "hex", p) for length, values in p_values.items() for p in values
    ]
    remaining_df = drop_significant_tokens(
        spark.createDataFrame(rows, ["token", "encoding", "p_value"]), 0.05
    )
    actual = collect_sorted_rows(remaining_df.select(F.length("token"), "p_value"))
    assert actual == [(20, 0.5), *((80, p) for p in p_values[80])]


def test_redaction_merges_overlapping_spans_and_updates_length(corpus):
    text = f'{HEX} 😀 token = "x.{HEX}.y" and {random_token("base62", 40, 0)}'
    redacted = '[SECRET] 😀 token = "[SECRET]" and [SECRET]'
    result_df = redact_secrets(
        corpus([(1, text), (1, text), (1, "plain"), (None, text)])
    )
    expected_df = corpus([(1, redacted), (1, redacted), (1, "plain"), (None, redacted)])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_corpus):
    assert_same_rows(
        collect_sorted_rows(find_secrets(odd_corpus)),
        [(row[0], []) for row in EDGE_CASE_ROWS],
    )
    assert collect_sorted_rows(redact_secrets(odd_corpus)) == collect_sorted_rows(
        odd_corpus
    )


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_corpus_returns_no_rows(corpus, operator):
    assert collect_sorted_rows(operator(corpus([]))) == []
