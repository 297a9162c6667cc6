import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from meterflow.llm import queries
from meterflow.llm.languages import identify_languages, train_language_model, viterbi
from tests.compare import collect_sorted_rows

# Synthetic languages: two in Latin script, one in Cyrillic and one in Greek.
SYLLABLES = {
    "aa": "ta ka ma lo",
    "bb": "sch ün ter ei",
    "cy": "да ны ко ст",
    "gr": "λο γα πο ει",
}


def make_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(
        corpus((0, make_language_text(lang, 500, 1), lang) for lang in SYLLABLES)
    )


def test_viterbi_finds_optimal_path_for_each_text():
    counts = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(0).normal(0, 2, (3, counts.sum()))
    offsets = np.cumsum(counts)[:-1]
    for doc_scores, path in zip(
        np.hsplit(scores, offsets), np.split(viterbi(scores, counts, 1.5), offsets)
    ):
        path_scores = {
            states: doc_scores[list(states), range(len(path))].sum()
            - 1.5 * np.count_nonzero(np.diff(states))
            for states in product(range(3), repeat=len(path))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_identifies_languages_of_held_out_documents(spark, delivery, delivered):
    actual = collect_sorted_rows(queries.document_languages(spark, delivery))
    folds = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 for doc in delivered]
    assert [row[1] for row in actual] == [fold == 2 for fold in folds]
    assert (
        np.mean(
            [row[2] == doc["lang"] for row, doc in zip(actual, delivered) if row[1]]
        )
        > 0.98
    )
    assert all(0 <= row[3] <= 1 for row in actual)


def test_segments_mixed_text_at_language_boundaries(corpus, model):
    text = " ".join(
        [
            make_language_text("aa", 30),
            make_language_text("bb", 10),
            make_language_text("cy", 1),
            make_language_text("aa", 20).upper(),
        ]
    )
    (result,) = identify_languages(corpus([(1, text)]), model).collect()
    assert result.spans == [
        (0, 30, "aa"),
        (30, 40, "bb"),
        (40, 41, "cy"),
        (41, 61, "aa"),
    ]
    assert result.lang_pred == "aa" and 0.7 < result.score < 0.85


def test_switch_penalty_controls_single_word_spans(corpus, model):
    docs = corpus(
        [(1, f"{make_language_text('aa', 9)} ei {make_language_text('aa', 9)}")]
    )
    assert [
        len(identify_languages(docs, model, p).first().spans) for p in (20.0, 1.0)
    ] == [1, 3]


def test_classifies_unseen_letters_by_script(corpus, model):
    result_df = identify_languages(
        corpus(enumerate(["щёж", "ψξζ", "12 - 34 ²"])), model
    )
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred") == [
        (0, "cy"),
        (1, "gr"),
        (2, "und"),
    ]


def test_trains_on_edge_cases_and_marks_only_texts_without_letters_undetermined(
    odd_corpus,
):
    model = train_language_model(odd_corpus)
    assert model.languages == ("de", "en")
    result_df = identify_languages(odd_corpus, model)
    assert result_df.filter("score BETWEEN 0 AND 1").count() == odd_corpus.count()
    undetermined = collect_sorted_rows(
        result_df.filter("lang_pred = 'und'"), "doc_id", "score", "spans"
    )
    assert undetermined == [(doc_id, 0.0, []) for doc_id in (1, 2, 3, None)]


def test_empty_corpus_returns_no_rows_and_empty_model_predicts_undetermined(
    corpus, model
):
    assert collect_sorted_rows(identify_languages(corpus([]), model)) == []
    empty_model = train_language_model(corpus([]))
    assert collect_sorted_rows(
        identify_languages(corpus([(1, "word")]), empty_model)
    ) == [(1, "und", 0.0, [])]
