"""The landing folder, where each published file is stored once as an immutable plain file.

A metadata file in the hidden `_arrivals` folder records each file's publication time and whether it
has a header. Files added externally are assumed to have a header, and their modification time is
used as the arrival time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import BYTE_ORDER_MARK
from meterflow.runtime import (
    create_local_df,
    run_concurrently,
    create_scratch_folder,
    clone_session,
)
from meterflow.schema import BIGINT, TEXT, struct
from meterflow.sources.catalogue import FILE_SUFFIX, HEADER_LINE, with_landing_outcomes
from meterflow.sources.feeds import create_file_stream_reader
from meterflow.sources.filesystem import Folder

_LINES_PER_BLOCK = 1024
# Hadoop does not support colons in file names, and hides names starting with an underscore or a
# dot. A percent sign is escaped only where it could be mistaken for one of these escape sequences,
# and is unescaped last.
_ESCAPES = {":": "%3A", "_": "%5F", ".": "%2E", "%": "%25"}
_UNSAFE_NAME_PATTERN = re.compile(r":|^[_.]|%(?=3A|5F|2E|25)")
# Omit the suffix's leading underscore, since it is escaped when it starts the file name.
_GLOB = "*" + FILE_SUFFIX.lstrip("_")

# A very high file open cost stops Spark from packing multiple files into one task. A file's first
# line is then the first row of a task, so it can be identified without a shuffle.
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": "64g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task's partition.
_ROWS_PER_TASK = 2**33
_TEXT_ROWS_SCHEMA = struct(
    file_name=TEXT, size=BIGINT, split_start=BIGINT, line_text=TEXT
)
_ARRIVALS_TYPE = "map<string, struct<micros: bigint, has_header: boolean>>"


class LandingFolder:
    """Writes published versions to the landing folder and reads monthly files back as lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._notes = self.folder.child("_arrivals")

    @classmethod
    def scratch(cls, spark: SparkSession) -> LandingFolder:
        """Create an empty landing folder in the shared folder, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "landing"))

    def file_names(self) -> list[str]:
        """Return the names of the landed monthly files."""
        return [name for name in self._stored_names() if name.endswith(FILE_SUFFIX)]

    def land(
        self, versions: DataFrame, lines: DataFrame, suffix: str = FILE_SUFFIX
    ) -> DataFrame:
        """Write the `versions` whose names are new and end in `suffix`; return each one's outcome.

        Files are renamed into place, so readers never see a partial write.
        """
        outcomes = with_landing_outcomes(versions, list(self._stored_names()), suffix)
        landed = outcomes.filter("outcome = 'landed'")
        # Collect only one row per file to rename; the lines stay on the executors.
        if files := landed.select(
            "file_id", "file_name", F.unix_micros("published_at")
        ).collect():
            self._write(
                files,
                lines.filter(F.col("file_id").isin([file.file_id for file in files])),
            )
        return outcomes.drop("published_at")

    def read_lines(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named monthly files (default: all) via `lines_in`, in one shuffle-free scan."""
        return self.lines_in(
            self._read_text(), self.file_names() if names is None else names
        )

    def stream_text(self) -> DataFrame:
        """Stream micro-batches of whole monthly files; use `lines_in` to get a batch's lines."""
        self.folder.create()
        return _select_monthly_lines(
            create_file_stream_reader(self._reader).text(f"{self.path}/{_GLOB}")
        )

    def lines_in(self, text_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Return file_name, landed_at, is_header and line_text for the named files in `text_df`.

        The header is identified by position, since a repeated header later on counts as a bad line.
        """
        metadata = self._arrivals(names)[F.col("file_name")]
        is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
        return text_df.filter(F.col("file_name").isin(*names)).select(
            "file_name",
            F.timestamp_micros(metadata["micros"]).alias("landed_at"),
            (is_first_row & (F.col("split_start") == 0) & metadata["has_header"]).alias(
                "is_header"
            ),
            "line_text",
        )

    def arrival_times(self, names: Sequence[str]) -> DataFrame:
        """Return file_name and landed_at for the named files, including empty ones."""
        files = self.spark.range(0, 1, 1, 1).select(F.explode(self._arrivals(names)))
        return files.selectExpr(
            "key AS file_name", "timestamp_micros(value.micros) AS landed_at"
        )

    def sizes(self) -> DataFrame:
        """Return line_count and char_count (excluding line breaks) per non-empty monthly file."""
        skipped_bytes = F.col("size") - F.sum(F.octet_length("line_text") + 1)
        # The line reader strips a leading byte order mark (BOM), so infer it from the file size.
        has_bom = skipped_bytes == len(BYTE_ORDER_MARK.encode())
        return (
            self._read_text()
            .groupBy("file_name", "size")
            .agg(
                F.count("*").alias("line_count"),
                (F.sum(F.length("line_text")) + has_bom.cast("int")).alias(
                    "char_count"
                ),
            )
            .drop("size")
        )

    @cached_property
    def _reader(self) -> SparkSession:
        return clone_session(self.spark, _ONE_SPLIT_PER_TASK)

    def _stored_names(self) -> dict[str, str]:
        char_by_escape = {escape: char for char, escape in _ESCAPES.items()}
        unescape = partial(
            re.sub, "|".join(char_by_escape), lambda match: char_by_escape[match[0]]
        )
        return {
            unescape(stored_name): stored_name for stored_name in self.folder.names()
        }

    def _arrivals(self, names: Sequence[str]) -> Column:
        metadata_files = set(self._notes.names())

        def read_metadata(stored_name: str) -> dict:
            if stored_name in metadata_files:
                return json.loads(self._notes.read_text(stored_name))
            return {
                "micros": 1000 * self.folder.modified_millis(stored_name),
                "has_header": True,
            }

        stored_names = self._stored_names()
        return F.from_json(
            F.lit(json.dumps({n: read_metadata(stored_names[n]) for n in names})),
            _ARRIVALS_TYPE,
        )

    def _read_text(self) -> DataFrame:
        paths = self.folder.matches(_GLOB)
        if not paths:
            return create_local_df(self.spark, [], _TEXT_ROWS_SCHEMA)
        return _select_monthly_lines(self._reader.read.text(paths))

    def _write(self, files: list[Row], lines: DataFrame) -> None:
        headers = (
            lines.filter(F.col("line_no") == HEADER_LINE).select("file_id").distinct()
        )
        writer = (
            _concat_lines_into_blocks(lines)
            .write.partitionBy("file_id")
            .option("compression", "none")
        )
        with self.folder.work_folder() as temp_folder:
            output_folder = temp_folder.child("text")
            header_rows, _ = run_concurrently(
                self.spark, headers.collect, partial(writer.text, output_folder.path)
            )
            ids_with_header = {row.file_id for row in header_rows}
            for file_id, name, micros in files:
                stored_name = _UNSAFE_NAME_PATTERN.sub(
                    lambda match: _ESCAPES[match[0]], name
                )
                metadata = {"micros": micros, "has_header": file_id in ids_with_header}
                self._notes.write_text(stored_name, json.dumps(metadata))
                if part_file := output_folder.any_name(f"file_id={file_id}"):
                    output_folder.move(
                        f"file_id={file_id}/{part_file}", self.folder, stored_name
                    )
                else:
                    self.folder.touch(stored_name)


def _concat_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Concatenate lines into ordered text blocks, with each file's blocks in a single partition.

    Sorting and concatenating the lines is distributed across all tasks, so the task that writes a
    file only has to copy its finished blocks.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    return (
        lines.groupBy(
            "file_id", F.expr(f"line_no DIV {_LINES_PER_BLOCK}").alias("block")
        )
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
        .repartition("file_id")
        .sortWithinPartitions("file_id", "block")
        .drop("block")
    )


def _select_monthly_lines(text_df: DataFrame) -> DataFrame:
    """Select the lines of monthly files with their file metadata. Filtering on it prunes files."""
    encoded_name = F.substring_index("_metadata.file_path", "/", -1)
    file_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    for char, escape in _ESCAPES.items():
        file_name = F.replace(file_name, F.lit(escape), F.lit(char))
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    ).filter(F.col("file_name").endswith(FILE_SUFFIX))
