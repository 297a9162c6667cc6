"""Cell-level audits: profile the raw values and reconcile them with the fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.audits.sketches import distinct_sketch
from meterflow.functions.calendar import month_of
from meterflow.functions.energy import is_finite, is_valid_reading
from meterflow.functions.fuel import FUEL_CODES
from meterflow.functions.text import normalize_code
from meterflow.functions.vectors import slot_count, slot_sum
from meterflow.operators.reshape import merge_vectors
from meterflow.plans.staging import parse_raw_days
from meterflow.schema import MAX_PERIODS, PERIOD_COLUMNS, TEXT_COLUMNS, UNIT_DAY


def cell_balance(raw: DataFrame) -> DataFrame:
    """Reconcile raw cells per month, counting null, invalid and valid cells and resulting facts.

    Rows without a valid date are grouped under a null month and produce no facts.
    """
    row_stats = parse_raw_days(raw).select(
        *UNIT_DAY,
        "readings",
        slot_count("cells").alias("filled"),
        slot_count("readings").alias("valid"),
        slot_sum("readings").alias("kwh"),
    )
    sums = (F.sum(name).alias(name) for name in ("filled", "valid", "kwh"))
    unit_days = merge_vectors(row_stats, UNIT_DAY, F.count("*").alias("rows"), *sums)
    has_date = F.col("trading_date").isNotNull()
    return unit_days.groupBy(month_of("trading_date").alias("trading_month")).agg(
        F.sum("rows").alias("raw_rows"),
        (F.sum("rows") * MAX_PERIODS - F.sum("filled")).alias("null_cells"),
        (F.sum("filled") - F.sum("valid")).alias("invalid_cells"),
        F.sum("valid").alias("valid_cells"),
        F.sum("kwh").alias("valid_kwh"),
        F.sum(F.when(has_date, slot_count("readings")).otherwise(0)).alias("fact_rows"),
        F.sum(F.when(has_date, slot_sum("readings")).otherwise(0.0)).alias("fact_kwh"),
    )


def unmapped_codes(raw: DataFrame) -> DataFrame:
    """Return the normalized fuel codes that default to Unknown, with the data volume of each."""
    normalized = raw.withColumn(
        "clean_code", F.coalesce(normalize_code("fuel_code"), F.lit(""))
    )
    unmapped = normalized.filter(~F.col("clean_code").isin(*FUEL_CODES))
    return (
        parse_raw_days(unmapped)
        .groupBy("clean_code")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("fuel_code").alias("spellings"),
            F.count_distinct("gen_code").alias("units"),
            F.sum(slot_count("readings")).alias("readings"),
            F.sum(slot_sum("readings")).alias("total_kwh"),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each wide column: nulls, invalid numbers, range, length and approx. cardinality."""
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    numeric_stats = _profile_columns(
        raw,
        PERIOD_COLUMNS,
        F.count_if(~is_valid_reading(value)).alias("invalid_rows"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    ).fillna({"invalid_rows": 0})
    text_stats = _profile_columns(
        raw, TEXT_COLUMNS, F.max(F.length(value)).alias("max_length")
    )
    return numeric_stats.unionByName(text_stats, allowMissingColumns=True).select(
        "column_name",
        "null_rows",
        "invalid_rows",
        "min_value",
        "max_value",
        "max_length",
        "approx_distinct",
    )


def _profile_columns(
    raw: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Profile columns of the same type; `agg_exprs` refer to each column's cells as `value`."""
    cells = raw.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    stats = cells.groupBy("position").agg(
        F.count_if(F.isnull("value")).alias("null_rows"),
        F.hll_sketch_estimate(distinct_sketch("value")).alias("approx_distinct"),
        *agg_exprs,
    )
    names = raw.sparkSession.tvf.posexplode(F.lit(list(columns))).toDF(
        "position", "column_name"
    )
    return names.join(stats, "position", "left").fillna(
        0, ["null_rows", "approx_distinct"]
    )
