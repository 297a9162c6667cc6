"""DataFrame helpers shared by the corpus operators. None of them uses Python UDFs."""

import json
from collections.abc import Callable, Sequence
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from meterflow.llm.words import CHUNK_BYTES
from meterflow.runtime import default_setting, materialize, get_shared_folder
from meterflow.sources.filesystem import Folder

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_work_dir: ContextVar[Folder | None] = ContextVar("work_folder", default=None)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder and clean up the upstream shuffle files.

    Besides truncating lineage, this matters before a join on a hot key: Spark splits a skewed join
    only if neither side is an aggregate on the join key, and broadcasts only tables whose size it
    knows.

    Arrow batches sent to Python default to `CHUNK_BYTES`. Spark's own default is 16 times as large,
    and a task holds several off-heap copies of each batch.
    """
    with (
        default_setting(rows.sparkSession, _RELEASE_SHUFFLES, "true"),
        default_setting(rows.sparkSession, _ARROW_BATCH_BYTES, CHUNK_BYTES),
    ):
        return materialize(rows, _work_dir.get())


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete intermediate tables it wrote with `stored`."""
    with Folder(spark, get_shared_folder(spark)).work_folder() as folder:
        context = copy_context()
        context.run(_work_dir.set, folder)
        return stored(context.run(build))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same doc_id."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return F.concat_ws(":", "doc_id", text_hash).alias("row_key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def tie_break_columns(docs: DataFrame) -> list[Column]:
    """Return the atomic fields of `row_struct()` as a final, order-independent tie-breaker."""
    atomic_fields = (
        field.name for field in docs.schema if isinstance(field.dataType, AtomicType)
    )
    return [F.col("row")[name] for name in atomic_fields]


def unpack_with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack `row_struct()` with new text, updating n_chars (if present) where the text changed."""
    rows = rows.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return rows.select(row.alias("row")).select("row.*")


def constant(value: Sequence | dict, data_type: str) -> Column:
    """Build a nested literal from JSON. It is parsed once, during plan optimisation."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply an iterating `func` without Spark inlining and recomputing `value` per iteration."""
    return F.transform(F.array(value), func)[0]


def range_number(value: Column, bounds: Sequence) -> Column:
    """Count the sorted `bounds` that are at most `value` by binary search; return 0 for null."""
    if not bounds:
        return F.lit(0)
    array = F.lit(list(bounds))
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return evaluate_once(value, binary_search)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_offsets(rows: DataFrame) -> DataFrame:
    """Compute the `total` weight and starting `offset` of each `series` and `range` in `rows`.

    This is the first phase of a distributed prefix sum. The ranges of a series must be numbered in
    sort order. The window function processes only one row per range.
    """
    totals = rows.groupBy("series", "range").agg(F.sum("weight").alias("total"))
    series_window = Window.partitionBy("series").orderBy("range")
    return stored(
        totals.withColumn("offset", F.sum("total").over(series_window) - F.col("total"))
    )


def prefix_sums(
    rows: DataFrame, offsets: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of weight per series, sorting one range at a time."""
    range_window = Window.partitionBy("series", "range").orderBy(*order_by)
    running_total = F.sum("weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = rows.withColumn("before", running_total - F.col("weight"))
    # An inner join would add a not-null filter on the range, which would evaluate it twice.
    with_offsets = local_sums.join(offsets.drop("total"), ["series", "range"], "left")
    return with_offsets.withColumn("before", F.col("before") + F.col("offset")).drop(
        "offset"
    )
