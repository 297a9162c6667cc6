"""The publisher's catalogue: file versions (source_files) and their lines (file_lines)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File name suffix shared by all monthly files and their corrections.
FILE_SUFFIX = "_Generation_MD.csv"
HEADER_LINE = 1


def monthly_file_name(month: str) -> str:
    """Return the published file name for a yyyyMM month."""
    return month + FILE_SUFFIX


def is_correction_file() -> Column:
    """Whether file_name is that of a correction, such as 202401_rev1_Generation_MD.csv."""
    return F.col("file_name").contains("_rev")


def _version_no() -> Column:
    return F.row_number().over(
        Window.partitionBy("file_name").orderBy("published_at", "file_id")
    )


def with_version_numbers(versions: DataFrame) -> DataFrame:
    """Filter to monthly files and add version_no (in publication order) and the version count."""
    version_count = F.count("*").over(Window.partitionBy("file_name")).cast("int")
    monthly_versions = versions.filter(F.col("file_name").endswith(FILE_SUFFIX))
    return monthly_versions.withColumns(
        {"version_no": _version_no(), "versions": version_count}
    )


def with_landing_outcomes(
    versions: DataFrame, existing_names: Sequence[str], suffix: str
) -> DataFrame:
    """Determine each version's landing outcome, given the `existing_names` in the folder.

    The outcome is `ignored` if the name does not end in `suffix`, `already_landed` if the name
    exists or has an earlier version, and `landed` otherwise.
    """
    file_name = F.col("file_name")
    outcome = (
        F.when(~file_name.endswith(suffix), "ignored")
        .when(file_name.isin(*existing_names) | (_version_no() > 1), "already_landed")
        .otherwise("landed")
    )
    return versions.select(
        "file_id", "file_name", "published_at", outcome.alias("outcome")
    )


def get_first_versions(versions: DataFrame) -> DataFrame:
    """Return the first published version of each monthly file, which is the one that lands."""
    return with_version_numbers(versions).filter("version_no = 1")


def get_republished_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each monthly file that was published more than once."""
    return with_version_numbers(versions).filter(
        "versions > 1 AND version_no = versions"
    )


def get_version_lines(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines of `versions` with the same schema as `LandingFolder.read_lines`."""
    return lines.join(versions, "file_id").select(
        "file_name",
        F.col("published_at").alias("landed_at"),
        (F.col("line_no") == HEADER_LINE).alias("is_header"),
        "line_text",
    )
