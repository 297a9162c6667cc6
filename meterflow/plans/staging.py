"""Staging: unpivot wide raw rows to one row per valid reading and standardise fuel types."""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.dates import DateWindow, date_prefix
from meterflow.functions.calendar import month_of
from meterflow.functions.fuel import fuel_type
from meterflow.functions.text import parse_date
from meterflow.functions.vectors import nullify_invalid, period_array
from meterflow.operators.reshape import unpack_periods


def parse_raw_days(raw_df: DataFrame) -> DataFrame:
    """Parse the date (null if invalid), month and fuel type of every raw row.

    The period columns become two vectors: `cells` with all values, and `readings` with valid ones.
    """
    parsed_df = raw_df.withColumns(
        {
            "trading_date": parse_date("trading_date"),
            "fuel_type": fuel_type("fuel_code"),
            "cells": period_array(),
        }
    ).drop(*schema.PERIOD_COLUMNS)
    return parsed_df.withColumns(
        {
            "trading_month": month_of("trading_date"),
            "readings": nullify_invalid(F.col("cells")),
        }
    )


def parse_dated_days(raw_df: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Parse raw rows and keep those with a valid date, within `window` if one is given."""
    if window is None:
        return parse_raw_days(raw_df).filter(F.col("trading_date").isNotNull())
    return parse_raw_days(_prefilter_by_months(raw_df, window.months())).filter(
        window.contains()
    )


def parse_days_in_months(raw_df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Parse raw rows and keep those dated in the given yyyyMM months."""
    return parse_raw_days(_prefilter_by_months(raw_df, months)).filter(
        F.col("trading_month").isin(*months)
    )


def staged_rows(days: DataFrame) -> DataFrame:
    """Unpack the output of `parse_dated_days` into staging rows, preserving duplicates."""
    return unpack_periods(days).select(*schema.STAGING.names)


def stage_readings(raw_df: DataFrame, window: DateWindow | None = None) -> DataFrame:
    """Return one staging row per valid reading in raw rows with a valid date, without a shuffle."""
    return staged_rows(parse_dated_days(raw_df, window))


def undated_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that have no valid date and so cannot be staged in any window."""
    return raw_df.filter(parse_date("trading_date").isNull()).selectExpr(
        *schema.RAW.names
    )


def _prefilter_by_months(raw_df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Drop rows whose date string cannot fall in `months`, using Parquet predicate pushdown."""
    return raw_df.filter(
        F.col("trading_date").contains(commonprefix([*map(date_prefix, months)]))
    )
