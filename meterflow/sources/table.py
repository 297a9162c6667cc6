"""A Parquet table with a fixed schema and layout."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.dates import DateWindow, date_prefix
from meterflow.runtime import (
    default_setting,
    create_local_df,
    run_concurrently,
    clone_session,
)
from meterflow.sources.filesystem import Folder

ExpandFn = Callable[[DataFrame], DataFrame]

_MONTH = "month"
_SNAPSHOT, _CURRENT = "snapshot", "current"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark coalesces shuffle partitions by size alone, which would leave a single task writing a few
# late readings to hundreds of date partitions.
_PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# A shuffle partition of this size expands to about 3 million rows, which a task can sort in memory.
_EXPANDING_WRITE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
# IDs are unique and readings rarely repeat, so Parquet would build a dictionary only to discard it.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#generation_id": "false",
    "parquet.enable.dictionary#generation_kwh": "false",
    "parquet.size.statistics.enabled": "false",
}
# Hex IDs dominate the size of a fact row. Snappy cannot compress them; Zstandard halves them.
_ID_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Only Spark's V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def count_rows_by_partition(df: DataFrame, column: str) -> Counter[str]:
    """Count rows per value of a year, month or date column, with sorted string keys."""
    counts = df.groupBy(column).count().selectExpr(f"cast({column} AS string)", "count")
    return Counter(dict(sorted(counts.collect())))


@contextmanager
def writing_partitions(spark: SparkSession, expanding: bool = False) -> Iterator[None]:
    """Temporarily tune AQE task sizes for a partitioned write, unless set on the session."""
    with ExitStack() as stack:
        for key, value in (
            _PARTITIONED_WRITE_SETTINGS
            | (_EXPANDING_WRITE_SETTINGS if expanding else {})
        ).items():
            stack.enter_context(default_setting(spark, key, value))
        yield


@dataclass(frozen=True)
class Table:
    """A Parquet table partitioned by `partition_by` and sorted by `cluster_by` within files.

    Write methods that take `expand` accept compact input, such as day vectors, and call `expand` to
    convert it to table rows after the shuffle. Set `arrive_grouped` to skip the shuffle when the
    input is always grouped by partition. Set `month_of_row` to subpartition by month.

    Writes stage new files and replace the old ones only after all tasks succeed, so a failed write
    changes nothing and the input may be read from the same table. Spark supports this only for
    partition overwrites, so unpartitioned tables use a single `snapshot=current` partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    arrive_grouped: bool = False
    month_of_row: Callable[[], Column] | None = field(default=None, compare=False)
    after_write: Callable[[Table], None] = field(default=lambda _: None, compare=False)

    @property
    def name(self) -> str:
        """The table name used in reports and SQL views."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def layer(self) -> str:
        """The warehouse layer, taken from the name of the parent folder."""
        return self.path.rsplit("/", 2)[-2]

    @property
    def data_path(self) -> str:
        """The folder containing the partitions, or the data files if the table is unpartitioned."""
        return self.path if self.partition_by else f"{self.path}/{_SNAPSHOT}={_CURRENT}"

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns under `path`, outermost first."""
        return [
            self.partition_by or _SNAPSHOT,
            *([_MONTH] if self.month_of_row else []),
        ]

    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the table has never been written."""
        return self._scan([self.data_path] if self.folder.any_name("") else [])

    def read_partitions(self, patterns: Iterable[str]) -> DataFrame:
        """Read the partitions whose values match the glob patterns, without listing other files."""
        return self._scan(
            self.folder.matches(_partition_glob(self.partition_by, patterns))
        )

    def read_partition(self, value: str) -> DataFrame:
        """Read a partition written by `write_partition`, dropping the partition column."""
        return self.read_partitions([value]).drop(self.partition_by)

    def read_months(self, months: Iterable[str]) -> DataFrame:
        """Read the given yyyyMM months of a date-partitioned or month-subpartitioned table."""
        if self.month_of_row:
            pattern = f"{self.partition_by}=*/{_partition_glob(_MONTH, months)}"
            return self._scan(self.folder.matches(pattern))
        return self.read_partitions(f"{date_prefix(month)}*" for month in months)

    def read_window(self, window: DateWindow) -> DataFrame:
        """Read the rows within `window` from a date-partitioned table."""
        return self.read_months(window.months()).filter(
            window.contains(self.partition_by)
        )

    def partitions(self) -> list[str]:
        """Return the stored partition values as sorted strings, including empty partitions."""
        return sorted(self._partition_folders())

    def row_counts(self, patterns: Iterable[str]) -> Counter[str]:
        """Count rows per partition matching the glob patterns, using only the Parquet footers."""
        column = self.partition_by
        paths = self.folder.matches(_partition_glob(column, patterns))
        if not paths:
            return Counter()
        counts = (
            replace(self, spark=self._footer_session)
            ._scan(paths)
            .groupBy(column)
            .count()
        )
        return Counter(
            dict(counts.selectExpr(f"cast({column} AS string)", "count").collect())
        )

    def overwrite(self, df: DataFrame, expand: ExpandFn | None = None) -> None:
        """Overwrite the entire table."""
        self._replace(self._partition_folders().values(), df, expand)

    def append(self, df: DataFrame) -> None:
        """Append `df`. Unlike the other writes, this is not idempotent: a retry duplicates rows."""
        self._write(df, None, "append")
        self.after_write(self)

    def replace_partitions(self, df: DataFrame, expand: ExpandFn | None = None) -> None:
        """Overwrite only the leaf partitions present in `df`; empty input overwrites nothing."""
        self._replace([], df, expand)

    def reload_partitions(
        self, values: Iterable[str], df: DataFrame, expand: ExpandFn | None = None
    ) -> None:
        """Like `replace_partitions`, but also clear old rows from the partitions in `values`."""
        folders = self._partition_folders()
        self._replace(
            [folders[value] for value in values if value in folders], df, expand
        )

    def write_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite a single partition with `df`, even if `df` is empty."""
        if not value.replace("-", "").replace("_", "").isalnum():
            raise ValueError(
                f"a partition label takes letters, digits, - and _, not {value!r}"
            )
        self.reload_partitions([value], df.withColumn(self.partition_by, F.lit(value)))

    @cached_property
    def folder(self) -> Folder:
        """The table's folder, which exists once the table has been written."""
        return Folder(self.spark, self.path)

    @cached_property
    def _footer_session(self) -> SparkSession:
        # Footer reads cost the same for any file size, so size tasks by core count, not by bytes.
        cores = str(self.spark.sparkContext.defaultParallelism)
        return clone_session(
            self.spark,
            _AGGREGATE_PUSHDOWN_SETTINGS | {"spark.sql.files.maxPartitionNum": cores},
        )

    def _partition_folders(self) -> dict[str, str]:
        prefix = f"{self.folder_columns[0]}="
        names = (name for name in self.folder.names() if name.startswith(prefix))
        return {unquote(name.removeprefix(prefix)): name for name in names}

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.data_path)
        # By default, Spark launches a separate listing task for each date partition.
        cores = self.spark.sparkContext.defaultParallelism
        with default_setting(self.spark, _LISTING_PARALLELISM_KEY, cores):
            return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _replace(
        self, folders: Iterable[str], df: DataFrame, expand: ExpandFn | None
    ) -> None:
        """Write `df`, then truncate the partitions in `folders` that were not overwritten.

        Each write generates new file names, so a partition that still has an old file got no rows.
        """
        root = self.folder
        if self.month_of_row:
            folders = [
                f"{name}/{month}"
                for name in folders
                for month in root.child(name).names()
            ]
        old_files = {name: root.any_name(name) for name in folders}
        self._write(df, expand, "overwrite")
        stale = [
            name
            for name, file in old_files.items()
            if file and root.exists(f"{name}/{file}")
        ]
        run_concurrently(
            self.spark, *(partial(self._empty_folder, name) for name in stale)
        )
        self.after_write(self)

    def _empty_folder(self, name: str) -> None:
        self._scan([]).drop(*self.folder_columns).write.parquet(
            f"{self.path}/{name}", "overwrite"
        )

    def _arranged(self, df: DataFrame, expand: ExpandFn | None) -> DataFrame:
        """Rebalance and sort for writing. Small partitions get one task; skewed ones get many."""
        if not self.arrive_grouped:
            df = df.hint("rebalance", *filter(None, [self.partition_by]))
        df = (expand(df) if expand else df).selectExpr(*self.schema.names)
        if self.month_of_row:
            df = df.withColumn(_MONTH, F.coalesce(self.month_of_row(), F.lit("none")))
        if not self.partition_by:
            df = df.withColumn(_SNAPSHOT, F.lit(_CURRENT))
        return df.sortWithinPartitions(*self.folder_columns, *self.cluster_by)

    def _write(self, df: DataFrame, expand: ExpandFn | None, mode: str) -> None:
        compression = _ID_COMPRESSION if "generation_id" in self.schema.names else {}
        writer = (
            self._arranged(df, expand)
            .write.mode(mode)
            .options(
                partitionOverwriteMode="dynamic", **_PARQUET_OPTIONS, **compression
            )
            .partitionBy(*self.folder_columns)
        )
        write_settings = writing_partitions(df.sparkSession, bool(expand))
        with write_settings if self.partition_by else nullcontext():
            writer.parquet(self.path)


def count_rows(tables: Sequence[Table]) -> Counter[Table]:
    """Count the rows in each of a warehouse's `tables` in one scan that reads no data columns."""
    existing_tables = [table for table in tables if table.folder.any_name("")]
    if not existing_tables:
        return Counter()
    spark = existing_tables[0].spark
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    with default_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        df = reader.parquet(*(table.data_path for table in existing_tables))
    paths = (
        f"/{table.layer}/{table.name}/{table.folder_columns[0]}="
        for table in existing_tables
    )
    counts = df.agg(
        *(F.count_if(F.col("_metadata.file_path").contains(path)) for path in paths)
    )
    return Counter(dict(zip(existing_tables, counts.first())))


def _partition_glob(column: str, patterns: Iterable[str]) -> str:
    return f"{column}={{{','.join(patterns)}}}"
