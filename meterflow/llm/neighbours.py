"""Approximate nearest neighbour search with a permutation index.

Nearby vectors rank a fixed set of pivots by distance in a similar order. Following Amato and
Savino, "Approximate similarity search in metric spaces using inverted files" (2008), each vector is
added to the posting lists of its nearest pivots, with the pivot's rank. A query reads the posting
lists of its own nearest pivots, ranks the vectors by Spearman's footrule, and computes exact
distances only for the top candidates.

The index is partitioned into blocks of bounded size, each with its own inverted files, so a hot
pivot or a large group of identical vectors does not skew a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.frames import stored
from meterflow.llm.words import sizes_to_offsets

_ROWS_PER_BATCH = 2_048
_INDEX_ENTRY_SCHEMA = "vec_id long, vector array<double>, pivots array<short>"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class PermutationIndex:
    """Pivot vectors, plus each indexed vector's block and `depth` nearest pivots in order."""

    pivots: np.ndarray
    depth: int
    blocks: int
    entries: DataFrame


def build_index(
    embeddings: DataFrame,
    pivots: int = 1_024,
    depth: int = 160,
    block_size: int = 8_192,
    sample_size: int = 4_096,
) -> PermutationIndex:
    """Index every valid `embedding` by its `vec_id`.

    Pivots are chosen by farthest-first traversal of at most `sample_size` vectors, sampled by hash.

    A row is skipped if its id is null, or its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate rows are dropped. Other
    columns are ignored.
    """
    if not 0 < pivots < 1 << 15 or min(depth, block_size, sample_size) < 1:
        raise ValueError("sizes must be positive, and the pivots fewer than 32,768")
    vectors = _filter_valid_embeddings(embeddings)
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimension, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (0, 0)
    vectors = vectors.filter(F.size("vector") == dimension)

    sample = (
        vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_size).toArrow()
    )
    pivot_vectors = (
        _select_farthest_first(_to_matrix(sample["vector"]), pivots)
        if num_vectors
        else np.empty((0, 0))
    )
    depth = min(depth, len(pivot_vectors))
    num_blocks = max(1, math.ceil(num_vectors / block_size))
    entries = vectors.mapInArrow(
        partial(_rank_pivots, pivot_vectors, depth), _INDEX_ENTRY_SCHEMA
    )
    entries = stored(entries.withColumn("block", _hash_partition_id(num_blocks)))
    return PermutationIndex(pivot_vectors, depth, num_blocks, entries)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_fraction: float = 0.04,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as query_id, rank, vec_id and score.

    Ranks start at 1. The score is the Euclidean distance between the original vectors in double
    precision; ties go to the smaller vec_id. Each block reranks 8 * k candidates plus
    `rerank_fraction` of its size, along with every vector whose footrule distance is within one
    rank per indexed pivot of the cutoff. Pivot permutations cannot distinguish near duplicates, so
    such a cluster is reranked in full, regardless of its size.

    `queries` has the same columns and validation rules as the indexed table. A query never matches
    its own id. An id with several vectors appears once, at its minimum distance. If there are fewer
    than `k` candidates, all are returned. If either input is empty, the result is empty.
    """
    queries = _filter_valid_embeddings(queries).filter(
        F.size("vector") == index.pivots.shape[1]
    )
    queries = stored(
        queries.mapInArrow(
            partial(_rank_pivots, index.pivots, index.depth), _INDEX_ENTRY_SCHEMA
        )
    )
    num_batches = max(1, math.ceil(queries.count() / queries_per_block))
    queries = queries.withColumn("batch", _hash_partition_id(num_batches)).withColumn(
        "block", _explode_partition_ids(index.blocks)
    )
    entries = index.entries.withColumn("batch", _explode_partition_ids(num_batches))

    def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(
            query_batch, block, k, 8 * k + math.ceil(rerank_fraction * len(block))
        )

    cogrouped = queries.groupBy("block", "batch").cogroup(
        entries.groupBy("block", "batch")
    )
    block_results = cogrouped.applyInArrow(search_block, _SEARCH_RESULT_SCHEMA)
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        block_results.select("query_id", F.inline(F.arrays_zip("vec_ids", "scores")))
        .groupBy("query_id", F.col("vec_ids").alias("vec_id"))
        .agg(F.min("scores").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>").alias("vector")
    df = embeddings.select(F.col("vec_id").cast("long"), vector).filter(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        is_finite & F.exists("vector", lambda value: value != 0)
    ).distinct()


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), num_partitions).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _select_farthest_first(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct rows, each the farthest from those already selected."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(selected) < count and min_sq_distances.max() > 0:
        selected.append(min_sq_distances.argmax())
        deltas = sample - sample[selected[-1]]
        min_sq_distances = np.minimum(
            min_sq_distances, np.einsum("ij,ij->i", deltas, deltas)
        )
    return sample[selected]


def _rank_pivots(
    pivots: np.ndarray, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sq_norms = np.square(pivots).sum(axis=1)
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            order = np.argsort(sq_norms - 2 * _to_matrix(chunk["vector"]) @ pivots.T)[
                :, :depth
            ]
            offsets = np.arange(len(chunk) + 1) * depth
            nearest_pivots = pa.ListArray.from_arrays(
                offsets, order.astype(np.int16).ravel()
            )
            yield chunk.append_column("pivots", nearest_pivots)


class InvertedFiles:
    """Inverted index for one block, mapping each pivot to a posting list of rows and ranks."""

    def __init__(self, permutations: np.ndarray) -> None:
        self._size, self._depth = permutations.shape
        postings = np.argsort(permutations.ravel(), kind="stable").astype(np.int32)
        self._rows, self._ranks = np.divmod(postings, self._depth)
        self._starts = sizes_to_offsets(
            np.bincount(permutations.ravel(), minlength=1 << 15)
        ).tolist()

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's Spearman footrule distance: the sum of absolute pivot rank differences.

        Unlisted pivots have rank `depth`. With no shared pivots the distance is depth * (depth + 1),
        and each shared pivot reduces it by twice the difference between `depth` and its larger rank.
        """
        posting_slices = [
            slice(*self._starts[pivot : pivot + 2]) for pivot in permutation.tolist()
        ]
        rows = np.concatenate([self._rows[span] for span in posting_slices])
        max_ranks = np.concatenate(
            [
                np.maximum(self._ranks[span], rank)
                for rank, span in enumerate(posting_slices)
            ]
        )
        reductions = np.bincount(rows, self._depth - max_ranks, self._size)
        return self._depth * (self._depth + 1) - 2 * reductions.astype(np.int64)


def _search_block(
    query_batch: pa.Table, block: pa.Table, k: int, num_candidates: int
) -> pa.Table:
    block = block.sort_by("vec_id")
    results = (
        list(_find_nearest_in_block(block, query_batch, k, num_candidates))
        if len(query_batch) and len(block)
        else []
    )
    columns = {"vec_ids": pa.list_(pa.int64()), "scores": pa.list_(pa.float64())}
    return pa.Table.from_pylist(results, pa.schema({"query_id": pa.int64(), **columns}))


def _find_nearest_in_block(
    block: pa.Table, query_batch: pa.Table, k: int, num_candidates: int
) -> Iterator[dict]:
    ids = block["vec_id"].to_numpy()
    vectors = _to_matrix(block["vector"])
    inverted_index = InvertedFiles(_to_matrix(block["pivots"]))
    queries = (
        query_batch["vec_id"].to_pylist(),
        _to_matrix(query_batch["vector"]),
        _to_matrix(query_batch["pivots"]),
    )
    for query_id, vector, permutation in zip(*queries):
        candidate_idx = np.flatnonzero(ids != query_id)
        if len(candidate_idx) > num_candidates:
            footrules = inverted_index.footrule(permutation)[candidate_idx]
            cutoff = np.partition(footrules, num_candidates - 1)[num_candidates - 1]
            candidate_idx = candidate_idx[footrules <= cutoff + len(permutation)]
        distances = np.sqrt(np.square(vectors[candidate_idx] - vector).sum(axis=1))
        order = np.lexsort([ids[candidate_idx], distances])
        _, first_idx_per_id = np.unique(ids[candidate_idx[order]], return_index=True)
        top_k = order[np.sort(first_idx_per_id)[:k]]
        yield {
            "query_id": query_id,
            "vec_ids": ids[candidate_idx[top_k]],
            "scores": distances[top_k],
        }
