"""Shard documents by Hilbert curve clustering on multiple metadata columns.

Rows that are close on the curve are close in every clustering column. Each shard therefore has a
small bounding box, and a reader filtering on any of those columns can skip most files using min/max
statistics. Uses only built-in DataFrame functions.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.frames import (
    constant,
    evaluate_once,
    prefix_sums,
    range_number,
    range_offsets,
    tie_break_columns,
    shuffle_partitions,
    stored,
    row_struct,
)
from meterflow.runtime import run_concurrently

_KEY_BITS = 52
_MAX_CURVE_BITS = 40
_MAX_DIMENSIONS = 5


def assign_hilbert_shards(
    docs: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add curve_index, shard and slot (zero-based position within the shard) to `docs`.

    Each dimension is quantized into 2**bits equi-depth cells, so skewed columns use the whole grid.
    Rows are sorted along the curve and split into contiguous shards whose row counts differ by at
    most one. Rows within a cell are ordered by hash, so a hot cell can span tasks and shards like
    any other key range. The result is independent of the input partitioning.

    Nulls sort first in each dimension. Text is only used as a dimension or tie-breaker. Duplicate
    rows each get a slot. Existing curve_index, shard and slot columns are overwritten. With fewer
    rows than shards, some shards are empty. Empty input returns an empty DataFrame.
    """
    curve_bits = bits * len(dimensions)
    if (
        num_shards < 1
        or len(dimensions) > _MAX_DIMENSIONS
        or not 0 < curve_bits <= _MAX_CURVE_BITS
    ):
        raise ValueError(
            "give at least one shard, and 1 to 5 dimensions of 40 bits in all at most"
        )
    bounds_jobs = (partial(_cell_bounds, docs, name, 1 << bits) for name in dimensions)
    bounds = run_concurrently(docs.sparkSession, *bounds_jobs)
    cells = F.array(*map(range_number, map(F.col, dimensions), bounds))
    salt_buckets = 1 << (_KEY_BITS - curve_bits)
    salt = F.pmod(F.xxhash64("doc_id", *dimensions), salt_buckets)
    keyed = (
        docs.select(row_struct(), cells.alias("cells"), salt.alias("key"))
        .withColumn("index", hilbert_index(F.col("cells"), len(dimensions), bits))
        .withColumn("key", F.col("index") * salt_buckets + F.col("key"))
    )

    num_ranges = shuffle_partitions(docs)
    quantiles = constant([k / num_ranges for k in range(num_ranges)], "array<double>")
    splits = F.percentile_approx("key", quantiles, max(10_000, 10 * num_ranges))
    row_count, splits = keyed.agg(F.count("*"), splits).first()
    keyed = keyed.withColumns(
        {
            "series": F.lit(0),
            "range": range_number(F.col("key"), splits),
            "weight": F.lit(1),
        }
    )
    ranked = prefix_sums(keyed, range_offsets(keyed), ["key", *tie_break_columns(docs)])

    shard_expr = f"(before * {num_shards} DIV {max(row_count, 1)})"
    shard_start_expr = (
        f"({shard_expr} * {row_count} + {num_shards - 1}) DIV {num_shards}"
    )
    row = (
        F.col("row")
        .withField("curve_index", F.col("index"))
        .withField("shard", F.expr(shard_expr).cast("int"))
        .withField("slot", F.expr(f"before - {shard_start_expr}"))
    )
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, to a new directory.

    Each shard is written by a single task, so choose the shard count for the target file size.
    """
    sorted_shards = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_shards.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count and per-dimension min/max values as `low` and `high` structs."""
    return sharded.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("high"),
    )


def find_overlapping_shards(
    bounds: DataFrame, query_ranges: Mapping[str, tuple]
) -> DataFrame:
    """Filter `compute_shard_bounds` output to shards that overlap all inclusive `query_ranges`."""
    for name, (low, high) in query_ranges.items():
        bounds = bounds.filter(
            (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
        )
    return bounds


def hilbert_index(cells: Column, num_dims: int, bits: int) -> Column:
    """Return the Hilbert curve index for an array of coordinates, each less than 2**bits."""
    num_corners = 1 << num_dims
    transitions = constant(_hilbert_transitions(num_dims), "array<int>")

    def apply_transition(point: Column, acc: Column, level: Column) -> Column:
        corner = sum(
            F.getbit(point[axis], level) * (1 << axis) for axis in range(num_dims)
        )
        transition = transitions[acc["state"] + corner]
        digit = transition % num_corners
        index = acc["index"] * num_corners + digit
        return F.struct(index.alias("index"), (transition - digit).alias("state"))

    initial = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    levels = F.sequence(F.lit(bits - 1), F.lit(0))
    result = evaluate_once(
        cells,
        lambda point: F.aggregate(levels, initial, partial(apply_transition, point)),
    )
    return result["index"]


def _hilbert_transitions(num_dims: int) -> list[int]:
    """Build the state transition table, following Hamilton, "Compact Hilbert Indices" (2006).

    A state encodes the curve's entry corner and exit axis within a cube. The element at
    state * 2**num_dims + corner is next_state * 2**num_dims + rank, where rank is the corner's
    position in the traversal order.
    """
    num_corners = 1 << num_dims

    def gray_code(value: int) -> int:
        return value ^ value >> 1

    def rotate_left(value: int, shift: int) -> int:
        return (value << shift | value >> (num_dims - shift)) % num_corners

    transitions = [0] * (num_dims * num_corners * num_corners)
    for state in range(num_dims * num_corners):
        axis, entry = divmod(state, num_corners)
        for rank in range(num_corners):
            odd_rank = (rank - 1) | 1
            inner_entry = gray_code(odd_rank - 1) if rank else 0
            inner_axis = (
                (gray_code(odd_rank) ^ gray_code(odd_rank + 1)).bit_length() - 1
                if rank
                else 0
            )
            next_axis = (axis + inner_axis + 1) % num_dims
            next_state = next_axis * num_corners + (
                entry ^ rotate_left(inner_entry, axis + 1)
            )
            corner = entry ^ rotate_left(gray_code(rank), axis + 1)
            transitions[state * num_corners + corner] = next_state * num_corners + rank
    return transitions


def _cell_bounds(docs: DataFrame, dimension: str, cells: int) -> list:
    """Return up to `cells` - 1 lower bounds, one for each equi-depth cell after the first.

    Each bound is the smallest value in that cell or a later one. Values are assigned to cells by
    their midrank, computed from exact row counts.
    """
    counts = docs.groupBy(F.col(dimension).alias("value")).agg(
        F.count("*").alias("weight")
    )
    counts = stored(
        counts.filter("value IS NOT NULL")
        .repartitionByRange("value")
        .withColumns({"series": F.lit(0), "range": F.spark_partition_id()})
    )
    offsets = range_offsets(counts)
    row_count = offsets.agg(F.sum("total")).first()[0] or 1
    cell = F.expr(f"(2 * before + weight) * {cells} DIV {2 * row_count}")
    bounds = []
    for cell_index, lower_bound in sorted(
        prefix_sums(counts, offsets, ["value"])
        .groupBy(cell)
        .agg(F.min("value"))
        .collect()
    ):
        bounds += [lower_bound] * (cell_index - len(bounds))
    return bounds
