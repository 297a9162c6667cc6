"""Streaming Parquet file sources, and helpers for replaying stored rows in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark ignores new files last modified more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each new file once, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    return (
        create_file_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(path)
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` similarly sized batches, ordered by `arrival_col`.

    The timestamp must not be null. Rows with the same timestamp stay in the same batch.
    """
    arrival_micros = F.unix_micros(arrival_col)
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(F.percentile_approx(arrival_micros, probabilities)).first()[0] or []
    )
    cutoffs = sorted(set(quantiles[:-1]))
    cutoff_filters = [
        F.lit(False),
        *(arrival_micros <= cutoff for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(current & ~previous) for previous, current in pairwise(cutoff_filters)
    ]
