from random import Random

import pytest

from meterflow.llm import queries
from meterflow.llm.substrings import factorize, remove_repeated_passages
from meterflow.llm.words import normalize_whitespace
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_prose

COLUMNS = "doc_id", "n_words", "n_removed", "text"


def test_factorize_extends_factors_and_checks_windows_across_boundaries():
    blocks = [b"a b c d x".split(), b"c d e".split()]
    actual = list(factorize(b"a b c d e f".split(), range(4), blocks, window=3))
    assert actual == [(0, 4, None), (2, 5, None), (3, 6, b"d e f")]


def test_repeated_passages_in_delivered_corpus_match_brute_force(
    spark, delivery, delivered_texts
):
    deduplicated = brute_force.without_repeats(delivered_texts, 13)
    assert sum(row[2] for row in deduplicated) > 0
    expected = [(*counts, brute_force.sha256(text)) for *counts, text in deduplicated]
    assert collect_sorted_rows(queries.repeated_passages(spark, delivery)) == expected


@pytest.mark.parametrize("window, anchor_words, block_words", [(9, 2, 3), (7, 7, 1)])
def test_small_vocabulary_with_anchor_collisions_matches_brute_force(
    corpus, window, anchor_words, block_words
):
    rng = Random(window)
    texts = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    result_df = remove_repeated_passages(
        corpus(texts), window, anchor_words, block_words
    )
    result_df = result_df.withColumn("text", normalize_whitespace("text"))
    assert collect_sorted_rows(result_df, *COLUMNS) == brute_force.without_repeats(
        texts, window
    )


def test_removes_only_full_windows_seen_in_earlier_documents(corpus):
    passage = make_prose(13)
    short_passage = make_prose(12, 1)
    texts = [
        f"{passage} - {passage} {short_passage}",
        f"one\n{passage}  two {short_passage}",
        passage.upper(),
    ]
    result_df = remove_repeated_passages(corpus([*enumerate(texts), (None, passage)]))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "spans.start", "spans.end"
    ) == [
        (0, texts[0], [], []),
        (1, f"one\ntwo {short_passage}", [1], [14]),
        (2, texts[2], [], []),
        (None, passage, [], []),
    ]


def test_preserves_line_breaks_and_spacing_in_remaining_text(corpus):
    expected_by_template = {
        " clean\r\n\n\ttext  ": " clean\r\n\n\ttext  ",
        "Títle {0}\n\n  body\ttext\n": "Títle\n\n  body\ttext\n",
        "Head\n\n{0} 漢字  tail": "Head\n\n漢字  tail",
        "{0} left {0} right": "left right",
    }
    texts = [
        make_prose(13),
        *(template.format(make_prose(13)) for template in expected_by_template),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(corpus(enumerate(texts))), "doc_id", "text"
    )
    assert [text for _, text in actual[1:]] == list(expected_by_template.values())


def test_returns_one_result_per_edge_case_row(odd_corpus):
    unchanged_rows = [
        (doc_id, len(brute_force.words(text)), 0, text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [(5, 80, 80, "") if row[0] == 5 else row for row in unchanged_rows]
    assert_same_rows(
        collect_sorted_rows(remove_repeated_passages(odd_corpus), *COLUMNS), expected
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert collect_sorted_rows(remove_repeated_passages(corpus([]))) == []
