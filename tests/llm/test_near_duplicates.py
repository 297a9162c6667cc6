from random import Random

import numpy as np
import pytest

from meterflow.llm import hyperminhash, queries
from meterflow.llm.links import linked_groups
from meterflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, replace_words, make_prose


def make_sketch_pairs(
    shared: int, own: int, pairs: int = 200
) -> tuple[np.ndarray, ...]:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (pairs, shared + 2 * own), np.uint64
    )
    hash_sets = np.sort(hashes[:, : shared + own]), np.sort(hashes[:, own:])
    sizes = np.full(pairs, shared + own)
    return (
        *(
            np.array([hyperminhash.build_sketch(row) for row in side])
            for side in hash_sets
        ),
        sizes,
        sizes,
    )


@pytest.mark.parametrize("union", [10, 100, 1_000, 10_000])
def test_jaccard_estimates_are_unbiased_and_pairs_at_threshold_pass(union):
    pairs = make_sketch_pairs(shared=union * 8 // 10, own=union // 10)
    assert hyperminhash.estimate_jaccard(*pairs)[0].mean() == pytest.approx(
        0.8, abs=0.006
    )
    assert hyperminhash.may_meet_threshold(0.8, *pairs).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    a, b, *sizes = make_sketch_pairs(shared=0, own=1_000, pairs=4_000)
    collisions = np.count_nonzero(a == b)
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(*sizes).sum(), rel=0.25
    )
    assert not hyperminhash.may_meet_threshold(0.8, a, b, *sizes).any()


def test_matches_brute_force_on_sample_corpus(spark, delivery, delivered_texts):
    expected = brute_force.near_duplicates(delivered_texts, 4)
    assert not all(is_kept for *_, is_kept in expected)
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, delivery))
        == expected
    )


def test_threshold_is_exact_and_only_ascii_case_and_whitespace_are_ignored(corpus):
    texts = [
        "a b c d e f g h",
        "A\tb  c d e\nf G",
        "i j k l m n o",
        "i j k l m n",
        "é",
        "É",
        "x y",
    ]
    result_df = find_near_duplicate_groups(
        corpus(enumerate([*texts, " X Y ", "y x"])), shingle_words=4
    )
    assert [row[1:3] for row in collect_sorted_rows(result_df)] == [
        *[(5, 0), (4, 0), (4, 2), (3, 3)],
        *[(1, 4), (1, 5), (1, 6), (1, 6), (1, 8)],
    ]


def test_finds_direct_and_transitive_matches_in_skewed_buckets(corpus):
    rng = Random(0)
    template = make_prose(100)
    revisions = [make_prose(100, 1)]
    # These variants share LSH buckets, but only those with nearly identical edits match.
    variants = [
        replace_words(template, *rng.sample(range(5, 100, 8), 3)) for _ in range(40)
    ]
    for step in range(60):
        revisions.append(
            replace_words(rng.choice(revisions), rng.randrange(100), mark=step)
        )
    texts = list(enumerate(rng.sample(variants + revisions, 101)))
    expected = brute_force.near_duplicates(texts, 5, 85)
    result_df = find_near_duplicate_groups(corpus(texts), min_percent=85, tile_size=4)
    assert collect_sorted_rows(result_df) == expected


def test_tiled_comparison_finds_pairs_that_do_not_match_bucket_representative(corpus):
    # Sets this large share every LSH band, but only texts with the same `mark` are 99% similar.
    template = make_prose(1_500)
    variants = [
        replace_words(template, 100, 200, mark=variant_id) for variant_id in range(25)
    ]
    texts = list(
        enumerate(f"{text} end{copy_id}" for copy_id in (0, 1) for text in variants)
    )
    result_df = find_near_duplicate_groups(corpus(texts), min_percent=99, tile_size=3)
    assert [row[2] for row in collect_sorted_rows(result_df)] == [*range(25)] * 2


def test_merges_connected_components_across_tasks(spark):
    edges_df = (
        spark.range(1, 200).filter("id != 100").selectExpr("id AS a", "id - 1 AS b")
    )
    actual = collect_sorted_rows(linked_groups(edges_df, links_per_task=50))
    assert actual == [(node, node // 100 * 100) for node in range(200) if node % 100]


def test_returns_one_result_per_edge_case_row(odd_corpus):
    expected = [(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (-7, 1, -7, True)]
    expected += [(4, 76, 4, True), (4, 76, 4, True), (5, 76, 4, False)]
    expected += [
        (6, 66, 6, True),
        (6, 86, 6, True),
        (None, 56, None, True),
        (None, 0, None, True),
    ]
    expected += [(2**62, len(brute_force.shingles(LONG_TEXT, 5)), 2**62, True)]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicate_groups(odd_corpus)), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_corpus):
    expected_df = odd_corpus.filter("NOT doc_id <=> 5").distinct()
    assert collect_sorted_rows(drop_near_duplicates(odd_corpus)) == collect_sorted_rows(
        expected_df
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert collect_sorted_rows(find_near_duplicate_groups(corpus([]))) == []
