"""Small synthetic corpora for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.runtime import create_local_df

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa the and ing ion".split()
_DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row row_key key range series weight before offset total size taken target index cells shard "
    "slot node component component_id kept verdict spans start end version place words item pool "
    "sequence_id count value features label block batch vector pivots score rank"
).split()


def make_prose(n_words: int, seed: int = 0) -> str:
    """Generate text with roughly the compression ratio and repetition rate of real prose."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with new words tagged with `mark`."""
    return " ".join(
        f"new{mark}x{k}" if k in positions else w for k, w in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows with optional lang, source and n_chars fields."""
    padded_rows = (
        row + ("en", "web", len(row[1] or ""))[len(row) - 2 :] for row in rows
    )
    return create_local_df(spark, padded_rows, StructType.fromDDL(_DOCUMENT_SCHEMA))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


LONG_TEXT = make_prose(150_000, seed=99)
# Covers nulls in every column, empty and very long texts, ties, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, make_prose(80, 1)),
    (4, make_prose(80, 1)),
    (5, make_prose(80, 1), None, "books", None),
    (6, make_prose(70, 2), "de", None, 1),
    (6, make_prose(90, 3)),
    (None, make_prose(60, 4)),
    (None, None),
    (-7, "naïve\xa0café 😀 漢字\x00 İ"),
    (2**62, LONG_TEXT),
]
