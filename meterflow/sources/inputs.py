"""Readers for the input tables, each stored as a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow import schema
from meterflow.schema import BIGINT, TEXT, TIMESTAMP, struct

INPUT_SCHEMAS: dict[str, StructType] = {
    "source_files": struct(file_id=BIGINT, file_name=TEXT, published_at=TIMESTAMP),
    "file_lines": struct(file_id=BIGINT, line_no=BIGINT, line_text=TEXT),
    "generation_raw": schema.RAW,
    "staged_readings": schema.STAGING,
    "reading_corrections": schema.CORRECTIONS,
}


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_catalogue(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the published file versions and their lines."""
    return _read_input(spark, data_dir, "source_files"), _read_input(
        spark, data_dir, "file_lines"
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed wide-format rows, one per file, unit, connection point and date."""
    return _read_input(spark, data_dir, "generation_raw")


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table written by previous runs."""
    return _read_input(spark, data_dir, "staged_readings")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated late-arriving readings, which use the staging layout."""
    return _read_input(spark, data_dir, "reading_corrections")
