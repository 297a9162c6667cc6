import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from meterflow.llm import queries
from meterflow.llm.neighbours import InvertedFiles, build_index, search
from meterflow.runtime import create_local_df
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return create_local_df(
        spark, rows, StructType.fromDDL("vec_id long, embedding array<double>")
    )


def recall(results: list[tuple], vectors: dict[int, list[float]]) -> float:
    """Return recall@10, counting a neighbour only if its distance also matches exactly."""
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert [row[:2] for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, 11)
    ]
    actual = [(query, score, vec_id) for query, _, vec_id, score in results]
    assert actual == sorted(actual)
    expected = {
        (query, *pair)
        for query in query_ids
        for pair in brute_force.find_nearest_neighbours(vectors, query, 10)
    }
    return len(expected.intersection(actual)) / len(expected)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30) for _ in range(50)])
    ranks = np.minimum(np.argsort(permutations), 6)
    distances = InvertedFiles(permutations[1:, :6]).footrule(permutations[0, :6])
    assert (distances == np.abs(ranks[1:] - ranks[0]).sum(axis=1)).all()


def test_recall_on_sample_embeddings(spark, delivery):
    embeddings = pq.read_table(f"{delivery}/embeddings.parquet").to_pydict()
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, delivery))
    assert (
        recall(actual, dict(zip(embeddings["vec_id"], embeddings["embedding"]))) >= 0.9
    )


def test_recall_across_blocks_with_dense_cluster(spark):
    points = np.random.default_rng(0).normal(size=(9_000, 48))
    points[::3] = points[0] + 0.1 * points[::3]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = build_index(embeddings_df, block_size=2_000)
    assert index.blocks == 5 and index.entries.count() == len(vectors)
    result_df = search(
        index, embeddings_df.filter("vec_id % 100 = 0"), queries_per_block=40
    )
    assert recall(collect_sorted_rows(result_df), vectors) >= 0.9


@pytest.mark.parametrize("spread", [1e-3, 1e-4])
def test_recall_with_near_duplicate_vectors(spark, spread):
    points = np.random.default_rng(0).normal(size=(6_000, 64))
    points[::3] = points[0] + spread * points[::3]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    )
    assert recall(collect_sorted_rows(result_df), vectors) >= 0.98


def test_skips_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0])]
    valid_rows += [(1, [4.0, 4.0]), (1, [9.0, 9.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *zip(range(100, 800, 100), invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 100 = 0")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, 0.0),
        (0, 2, 3, 0.0),
        (0, 3, 1, 5.0),
    ]


def test_empty_index_returns_no_rows(spark):
    index = build_index(make_embeddings_df(spark, []))
    assert (
        collect_sorted_rows(search(index, make_embeddings_df(spark, [(0, [1.0])])))
        == []
    )
