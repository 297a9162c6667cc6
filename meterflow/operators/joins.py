"""Null-safe joins and upserts, in which null keys match each other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi or anti) join, keeping one copy of `keys`."""
    key_aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def upsert_by_key(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by delete and insert, replacing all existing rows for each key in `updates_df`."""
    unchanged_df = join_null_safe(
        existing_df, updates_df.select(*keys).distinct(), keys, "left_anti"
    )
    return unchanged_df.unionByName(updates_df)
