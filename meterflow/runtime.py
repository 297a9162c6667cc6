"""Shared job utilities for scratch storage, lineage truncation and concurrent execution."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.sources.filesystem import Folder

_MAX_CONCURRENT_STEPS = 16

_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    return (
        Folder(spark, get_shared_folder(spark))
        .new_session_folder(f"meterflow-{purpose}")
        .path
    )


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write `rows` to the shared folder, or to a `folder` within it, and read them back.

    This truncates lineage, and the result survives executor loss. Its size is known, so Spark
    can reliably decide whether to broadcast it in a join.
    """
    spark = rows.sparkSession
    path = f"{folder.path if folder else create_scratch_folder(spark, 'rows')}/{uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def iterate(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done`. Each result is materialized, and only the last two are kept."""
    spark = rows.sparkSession
    for folder in Folder(
        spark, create_scratch_folder(spark, "steps")
    ).successive_folders(keep=2):
        rows = materialize(rows, folder)
        if is_done(rows):
            return rows
        rows = step(rows)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job metadata without starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a new session with the configuration of `spark` and the given overrides."""
    session = spark.newSession()
    inherited = {
        k: value for k, value in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }
    for key, value in (inherited | overrides).items():
        session.conf.set(key, value)
    return session


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a config value, unless it is already set on the session.

    Settings are reference counted, so blocks may overlap across threads; the last to exit unsets
    the value. The change is visible to other threads, so it must not affect query results.
    """
    ref_key = (spark, key)
    with _settings_lock:
        should_apply = (
            ref_key in _setting_ref_counts or spark.conf.get(key, None) is None
        )
        if should_apply:
            _setting_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        if should_apply:
            with _settings_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(key)


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits steps to a thread pool, and wait for all of them on exit.

    Each step inherits the caller's job group.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        yield lambda step, *args: pool.submit(
            inheritable_thread_target(spark)(step), *args
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Errors are raised only after all steps finish. Multiple errors are raised as an ExceptionGroup.
    """
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    errors = [future.exception() for future in futures if future.exception()]
    if len(errors) > 1:
        raise ExceptionGroup("several steps failed", errors)
    return [future.result() for future in futures]
