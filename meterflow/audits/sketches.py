"""Approximate aggregates from fixed-size sketches, for when exact ones would shuffle every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schema import READING_KEY

# 2^14 registers give a standard error of 0.8%, and exact counts for small sets.
_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50_kwh": 0.5, "p90_kwh": 0.9, "p99_kwh": 0.99}


def distinct_sketch(*columns: str) -> Column:
    """Aggregate into a mergeable HyperLogLog sketch, skipping rows whose last column is null."""
    hashed = F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns))
    return F.hll_sketch_agg(hashed, _SKETCH_BITS)


def build_monthly_sketches(staged: DataFrame) -> DataFrame:
    """Build row counts and unit and natural key sketches by month and fuel, skipping null units."""
    return (
        staged.filter(F.col("gen_code").isNotNull())
        .groupBy("trading_month", "fuel_type")
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("gen_code").alias("unit_sketch"),
            distinct_sketch(*READING_KEY).alias("key_sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct units and keys per fuel by month, year and overall."""
    rollup_keys = F.array(
        "trading_month", F.substring("trading_month", 1, 4), F.lit("All")
    )
    return (
        sketches.withColumn("span", F.explode(rollup_keys))
        .groupBy("fuel_type", "span")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("unit_sketch")).alias("approx_units"),
            F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("approx_keys"),
        )
    )


def reading_quantiles(staged: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of readings per month and fuel."""
    quantiles = F.percentile_approx(
        "generation_kwh", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return staged.groupBy("trading_month", "fuel_type").agg(
        F.count("*").alias("readings"),
        F.max("generation_kwh").alias("max_kwh"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )
