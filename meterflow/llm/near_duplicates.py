"""Detect near-duplicate documents with HyperMinHash and verify them on their full shingle sets.

1. Collapse documents with identical shingle sets into one node, so copies add no comparisons.
2. Assign nodes that match on a band of registers to the same LSH bucket.
3. Compare each bucket member with the bucket's representative, its most central member. This takes
   linear time and connects almost all of a near-duplicate cluster, regardless of its size.
4. Members of a bucket may still be in different components. Prune nodes that share too few shingles
   with all other components combined. This avoids comparing documents that only share boilerplate,
   or that fall just below the threshold for a large cluster, with each of its members.
5. Compare the remaining nodes in tiles of bounded size, so skewed buckets lose no edges.

Similarity is first estimated from sketches. Only pairs that pass are compared on their full sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import (
    select_id_and_text,
    row_key,
    stored,
    materialize_result,
    row_struct,
)
from meterflow.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    may_meet_threshold,
    build_sketch,
)
from meterflow.llm.links import linked_groups
from meterflow.llm.words import (
    sizes_to_offsets,
    find_run_starts,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)

Counts = Column | np.ndarray

_BITMAP_BITS = 4096
_SKETCH_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, digest binary, sketch binary"
)
_SHINGLE_SCHEMA = (
    "node long, n_shingles long, sketch binary, centrality long, "
    "shingles array<long>, bitmap binary"
)
_PAIR_SCHEMA = "a long, b long"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, tile_size: int = 128
) -> DataFrame:
    """Group near duplicates, returning doc_id, n_shingles, component_id and kept for each row.

    A document's shingle set holds 64-bit hashes of its distinct `shingle_words`-word sequences,
    after ASCII lowercasing; a shorter text is a single shingle. Two documents are connected if
    their Jaccard similarity is at least `min_percent` percent. component_id is the smallest doc_id
    in the connected component, and that document is marked as kept.

    Null or empty texts never match. Long texts are not truncated. Rows that share a doc_id are each
    evaluated on their own text, and duplicate rows produce duplicate results. component_id is null
    only if all of the component's doc_ids are null. Other columns are ignored. Empty input returns
    an empty result.
    """
    build_groups = partial(
        _build_duplicate_groups, docs, shingle_words, min_percent, tile_size
    )
    return materialize_result(docs.sparkSession, build_groups).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, tile_size: int = 128
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same doc_id and text are deduplicated.
    """
    build_groups = partial(
        _build_duplicate_groups, docs, shingle_words, min_percent, tile_size
    )
    retained_keys = (
        materialize_result(docs.sparkSession, build_groups)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    unique_docs = docs.select(row_struct(), row_key()).dropDuplicates(["row_key"])
    return unique_docs.join(retained_keys, "row_key").select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, min_percent: int, tile_size: int
) -> DataFrame:
    if shingle_words < 1 or tile_size < 1 or not 0 < min_percent <= 100:
        raise ValueError("sizes must be positive and min_percent between 1 and 100")
    texts = select_id_and_text(docs).select("*", row_key())
    sketches = stored(
        texts.mapInArrow(partial(_sketch_texts, shingle_words), _SKETCH_SCHEMA)
    )
    nodes = stored(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "row_key", "sketch")))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, shingle_words, min_percent, tile_size)

    labelled = _with_component(nodes.select("node", "digest", "doc_id"), components)
    component_ids = stored(
        labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    digest_components = labelled.join(component_ids, "component").select(
        "digest", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(digest_components, "digest", "left").select(
        "doc_id",
        "row_key",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    tile_size: int,
) -> DataFrame:
    members = _bucket_members(nodes, min_percent / 100)
    candidates = _build_candidates(members, nodes, texts, shingle_words)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        intersection_size = F.size(
            F.array_intersect("shingles", "other_shingles")
        ).cast("long")
        is_match = _meets_jaccard_threshold(
            min_percent,
            intersection_size,
            F.col("n_shingles"),
            F.col("other_n_shingles"),
        )
        return (
            _join_pair_attributes(pairs, candidates, "n_shingles", "shingles")
            .filter(is_match)
            .select("a", "b")
        )

    representative_pairs = _join_pair_attributes(
        _pair_with_representatives(members, candidates),
        candidates,
        "n_shingles",
        "sketch",
    )
    candidate_pairs = representative_pairs.mapInArrow(
        partial(_filter_candidate_pairs, min_percent), _PAIR_SCHEMA
    )
    initial_components = linked_groups(verify_pairs(candidate_pairs))

    unresolved = _find_unresolved_nodes(
        stored(_with_component(members, initial_components)), candidates, min_percent
    )
    tile_pairs = _build_tile_pairs(members, unresolved, tile_size)
    remaining_pairs = tile_pairs.mapInArrow(
        partial(_filter_tile_pairs, min_percent), _PAIR_SCHEMA
    ).distinct()
    return linked_groups(verify_pairs(remaining_pairs).union(initial_components))


def _meets_jaccard_threshold(
    percent: int, intersection_size: Counts, size_a: Counts, size_b: Counts
) -> Counts:
    """Check whether two sets have a Jaccard similarity of at least `percent` percent."""
    return (100 + percent) * intersection_size >= percent * (size_a + size_b)


def _bucket_members(nodes: DataFrame, similarity: float) -> DataFrame:
    """Return bucket, node and bucket size (`count`) for LSH buckets with more than one node."""
    bands = nodes.select(
        "node", F.explode(band_keys(F.col("sketch"), similarity)).alias("bucket")
    )
    return stored(
        bands.join(
            stored(bands.groupBy("bucket").count().filter("count > 1")), "bucket"
        )
    )


def _build_candidates(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, size: int
) -> DataFrame:
    """Return the nodes that share a bucket, with their full shingle sets.

    A node's centrality is the total size of its buckets. Edits reduce the number of matching bands,
    so centrality is highest for the text from which the others were derived.
    """
    with_centrality = (
        members.groupBy("node")
        .agg(F.sum("count").alias("centrality"))
        .join(nodes, "node")
    )
    with_text = with_centrality.join(
        texts.drop("doc_id").dropDuplicates(["row_key"]), "row_key"
    )
    return stored(with_text.mapInArrow(partial(_shingle_texts, size), _SHINGLE_SCHEMA))


def _pair_with_representatives(members: DataFrame, candidates: DataFrame) -> DataFrame:
    with_centrality = members.join(candidates.select("node", "centrality"), "node")
    representatives = with_centrality.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("b")
    )
    pairs = members.join(stored(representatives), "bucket").selectExpr("node AS a", "b")
    return pairs.filter("a != b").distinct()


def _find_unresolved_nodes(
    members: DataFrame, candidates: DataFrame, min_percent: int
) -> DataFrame:
    """Return the nodes that could still match a node in another component.

    `common` counts a node's shingles that also occur in other components. It is an upper bound on
    the node's intersection size with any single member of those components.
    """

    def filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
        key_flags = df.groupBy(key).agg(
            (F.min("component") < F.max("component")).alias("spans")
        )
        return df.join(stored(key_flags.filter("spans").select(key)), key, "semi")

    unresolved = (
        filter_cross_component_keys(members, "bucket")
        .select("node", "component")
        .distinct()
    )
    unresolved = stored(unresolved.join(candidates, "node"))
    shingles = unresolved.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        filter_cross_component_keys(shingles, "shingle").groupBy("node").count()
    )
    with_bounds = unresolved.drop("shingles").join(
        shared_counts.toDF("node", "common"), "node"
    )
    return stored(
        with_bounds.filter(100 * F.col("common") >= min_percent * F.col("n_shingles"))
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join node a's columns under their original names, and node b's as other_<name>."""
    left = nodes.select(F.col("node").alias("a"), *columns)
    right = left.toDF("b", *(f"other_{name}" for name in columns))
    return pairs.join(right, "b").join(left, "a")


def _build_tile_pairs(
    members: DataFrame, unresolved: DataFrame, tile_size: int
) -> DataFrame:
    """Collect the members of each pair of tiles that could contain an undiscovered edge.

    A bucket's largest component gets dedicated tiles, which are never paired with each other.
    """
    members = members.select("bucket", "node").join(unresolved, "node")
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil(F.max("count") / tile_size).alias("settled_tiles"),
        F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("open_tiles"),
    )
    in_largest = F.col("component") == F.col("largest")
    num_open_tiles = F.col("open_tiles")
    node_hash = F.xxhash64("node")
    dedicated_tile = F.when(
        in_largest, num_open_tiles + F.pmod(node_hash, "settled_tiles")
    )
    max_partner = (
        F.when(in_largest, num_open_tiles).otherwise(
            num_open_tiles + F.col("settled_tiles")
        )
        - 1
    )
    tile_assignments = (
        members.join(stored(buckets.filter("open_tiles > 0")), "bucket")
        .withColumn("tile", dedicated_tile.otherwise(F.pmod(node_hash, num_open_tiles)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_partner)))
        .filter("tile != partner")
        .withColumn("tiles", F.sort_array(F.array("tile", "partner")))
        # Avoid skew: Spark would otherwise reuse the join's partitioning, one task per whole bucket.
        .repartition("bucket", "tiles")
    )
    member = F.struct("node", "component", "n_shingles", "common", "sketch", "bitmap")
    return tile_assignments.groupBy("bucket", "tiles").agg(
        F.collect_list(member).alias("members")
    )


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        words = split_words(pc.ascii_lower(chunk["text"]))
        for hashes in np.split(
            words.window_hashes(size), sizes_to_offsets(words.counts)[1:-1]
        ):
            shingles = np.sort(hashes[: max(1, len(hashes) - size + 1)])
            yield shingles[find_run_starts(shingles)]


def _sketch_texts(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = list(_shingle_sets(chunk["text"], size))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "sketch": [
                    build_sketch(shingles).tobytes() for shingles in shingle_sets
                ],
            }
        )


def _shingle_texts(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = [
            hashes.view(np.int64) for hashes in _shingle_sets(chunk["text"], size)
        ]
        passthrough = {
            name: chunk[name] for name in ("node", "n_shingles", "sketch", "centrality")
        }
        yield pa.record_batch(
            passthrough
            | {
                "shingles": shingle_sets,
                "bitmap": list(map(_build_bitmap, shingle_sets)),
            }
        )


def _build_bitmap(shingles: np.ndarray) -> bytes:
    return np.packbits(
        np.bincount(shingles % _BITMAP_BITS, minlength=_BITMAP_BITS)
    ).tobytes()


def _decode_registers(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(to_utf8_bytes(sketches)), np.uint16).reshape(
        -1, BUCKETS
    )


def _filter_candidate_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = _decode_registers(batch["sketch"]), _decode_registers(
            batch["other_sketch"]
        )
        sizes = batch["n_shingles"].to_numpy(), batch["other_n_shingles"].to_numpy()
        yield batch.select(["a", "b"]).filter(
            may_meet_threshold(percent / 100, *sketches, *sizes)
        )


def _filter_tile_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing members `offset` positions apart, vectorized across lists.

    Sketch estimates are too coarse to separate matches from pairs just below the threshold, which
    are common in large buckets. Each pair must therefore also pass an exact upper bound on its
    intersection size: every bit set in only one bitmap implies a shingle that is not shared.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes, components, sizes, shared_counts = (
            members.field(i).to_numpy() for i in range(4)
        )
        registers = _decode_registers(members.field("sketch"))
        bitmaps = np.frombuffer(
            b"".join(to_utf8_bytes(members.field("bitmap"))), np.uint64
        )
        bitmaps = bitmaps.reshape(-1, _BITMAP_BITS // 64)
        collision_counts = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        lengths = pc.list_value_length(batch["members"]).to_numpy()
        max_offsets = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(nodes)) - 1

        for offset in range(1, lengths.max(initial=0)):
            is_cross_component = components[:-offset] != components[offset:]
            left_idx = np.flatnonzero(
                is_cross_component & (max_offsets[:-offset] >= offset)
            )
            pair_idx = np.stack([left_idx, left_idx + offset])
            shared_bits = np.bitwise_count(
                bitmaps[left_idx] & bitmaps[left_idx + offset]
            ).sum(axis=1, dtype=np.int64)
            max_intersection = np.minimum(
                shared_counts[pair_idx], shared_bits + collision_counts[pair_idx]
            ).min(axis=0)
            pair_idx = pair_idx[
                :, _meets_jaccard_threshold(percent, max_intersection, *sizes[pair_idx])
            ]
            if pair_idx.size:
                is_candidate = may_meet_threshold(
                    percent / 100, *registers[pair_idx], *sizes[pair_idx]
                )
                min_nodes, max_nodes = np.sort(nodes[pair_idx[:, is_candidate]], axis=0)
                yield pa.record_batch({"a": max_nodes, "b": min_nodes})
