"""Audits of conflicting readings: values dropped by max-value deduplication, and reload impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import month_of
from meterflow.functions.energy import percent, sum_where
from meterflow.functions.fuel import RENEWABLE
from meterflow.functions.vectors import slot_count, slot_mask, slot_sum
from meterflow.operators.reshape import merge_vectors, pack_periods, unpack_periods
from meterflow.operators.selection import deduplicate_day_vectors
from meterflow.plans.facts import FUEL, build_fact_days
from meterflow.plans.staging import parse_dated_days, parse_raw_days
from meterflow.quality.checks import row_passes
from meterflow.quality.suites import READING_CHECKS
from meterflow.schema import READING_KEY, UNIT_DAY


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Count duplicate natural keys by month, unit and cause: several_points, revised, repeated."""
    key_stats = staged.groupBy(*READING_KEY).agg(
        F.count("*").alias("copies"),
        (F.min("poc_code") != F.max("poc_code")).alias("several_points"),
        F.min("generation_kwh").alias("lowest_kwh"),
        F.max("generation_kwh").alias("kept_kwh"),
        F.sum("generation_kwh").alias("staged_kwh"),
    )
    cause = (
        F.when(F.col("several_points"), "several_points")
        .when(F.col("lowest_kwh") != F.col("kept_kwh"), "revised")
        .otherwise("repeated")
    )
    return (
        key_stats.filter("copies > 1")
        .groupBy(
            month_of("trading_date").alias("trading_month"),
            "gen_code",
            cause.alias("cause"),
        )
        .agg(
            F.count("*").alias("key_count"),
            F.sum(F.col("copies") - 1).alias("dropped_rows"),
            F.sum("kept_kwh").alias("kept_kwh"),
            F.sum("staged_kwh").alias("staged_kwh"),
        )
    )


def overstated_energy(raw: DataFrame) -> DataFrame:
    """Summarize keys whose retained maximum exceeds the latest reading, per month and unit."""
    unit_rows = parse_dated_days(raw).filter(F.col("gen_code").isNotNull())
    deliveries = merge_vectors(unit_rows, [*UNIT_DAY, "landed_at"])
    redelivered = deliveries.withColumn(
        "deliveries", F.count("*").over(Window.partitionBy(*UNIT_DAY))
    ).filter("deliveries > 1")
    key_stats = (
        unpack_periods(redelivered)
        .groupBy(*READING_KEY)
        .agg(
            F.max("generation_kwh").alias("kept_kwh"),
            F.max_by("generation_kwh", "landed_at").alias("latest_kwh"),
        )
    )
    return (
        key_stats.filter("kept_kwh > latest_kwh")
        .groupBy(month_of("trading_date").alias("trading_month"), "gen_code")
        .agg(
            F.count("*").alias("overstated_keys"),
            F.sum("kept_kwh").alias("kept_kwh"),
            F.sum("latest_kwh").alias("latest_kwh"),
        )
    )


def facts_by_file(raw: DataFrame) -> DataFrame:
    """Return raw row, reading and fact counts and total fact energy per file_name.

    Each fact is attributed to the file containing its reading; ties go to the earliest file.
    """
    arrival_cols = ["landed_at", "file_name"]
    candidates = merge_vectors(parse_dated_days(raw), [*UNIT_DAY, *arrival_cols])
    facts = deduplicate_day_vectors(
        candidates.withColumn("filled", slot_mask("readings")), UNIT_DAY, arrival_cols
    )
    fact_totals = facts.groupBy("file_name").agg(
        F.sum(slot_count("readings")).alias("fact_rows"),
        F.sum(slot_sum("readings")).alias("fact_kwh"),
    )
    dated_readings = F.when(F.col("trading_date").isNotNull(), slot_count("readings"))
    counts = F.count("*").alias("raw_rows"), F.sum(dated_readings).alias("readings")
    raw_totals = parse_raw_days(raw).groupBy("file_name").agg(*counts)
    return raw_totals.join(fact_totals, "file_name", "left").fillna(0)


def compute_reload_impact(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute how a reload would change the facts for each date with readings in both inputs."""
    parsed = parse_dated_days(raw)
    # Prune both sides to their common dates. One row per date is always small enough to broadcast.
    common_dates = F.broadcast(
        _distinct_dates(staged).join(_distinct_dates(parsed), "trading_date")
    )
    existing = pack_periods(
        staged.join(common_dates, "trading_date", "left_semi"), UNIT_DAY
    )
    incoming = merge_vectors(
        parsed.join(common_dates, "trading_date", "left_semi"), UNIT_DAY
    )

    join_condition = [F.expr(f"stored.{key} <=> loaded.{key}") for key in UNIT_DAY]
    joined = existing.alias("stored").join(
        incoming.alias("loaded"), join_condition, "full"
    )
    days = joined.select(
        F.coalesce("stored.trading_date", "loaded.trading_date").alias("trading_date"),
        F.coalesce("stored.readings", F.array()).alias("old"),
        F.coalesce("loaded.readings", F.array()).alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    return (
        days.select("trading_date", F.inline(F.arrays_zip(old, new)))
        .groupBy("trading_date")
        .agg(
            F.count_if(old.isNull() & new.isNotNull()).alias("added"),
            F.count_if(old.isNotNull() & new.isNull()).alias("removed"),
            F.count_if(new > old).alias("raised"),
            F.count_if(new < old).alias("lowered"),
            F.count_if(new == old).alias("unchanged"),
            F.sum(old).alias("old_kwh"),
            F.sum(new).alias("new_kwh"),
        )
        .dropna(subset=["old_kwh", "new_kwh"])
    )


def _distinct_dates(df: DataFrame) -> DataFrame:
    return df.select("trading_date").distinct()


def compute_merge_impact(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute how merging unvalidated corrections would restate monthly energy and renewable share.

    A valid correction inserts a fact, increases an existing one or is ignored. Existing and
    corrected day vectors are co-located in one shuffle, and only then compared period by period.
    """
    updates = build_fact_days(corrections.filter(row_passes(READING_CHECKS)), FUEL)
    existing = build_fact_days(staged, FUEL)
    is_late = F.col("is_late")
    combined = existing.withColumn("is_late", F.lit(False)).union(
        updates.withColumn("is_late", F.lit(True))
    )
    kwh = F.col("generation_kwh")
    is_renewable = F.col("fuel_type").isin(*RENEWABLE)
    # Days without corrections need no per-period comparison, so collapse them to a daily total.
    is_corrected = F.bool_or(is_late).over(Window.partitionBy(*UNIT_DAY))
    days = combined.withColumn("is_corrected", is_corrected).withColumn(
        "readings",
        F.when(F.col("is_corrected"), F.col("readings")).otherwise(
            F.array(slot_sum("readings"))
        ),
    )
    key_stats = (
        unpack_periods(days)
        .groupBy(*READING_KEY)
        .agg(
            F.sum(F.when(~is_late, kwh)).alias("old"),
            F.sum(F.when(is_late, kwh)).alias("offered"),
            sum_where(~is_late & is_renewable, "generation_kwh").alias("old_renewable"),
            sum_where(is_late & is_renewable, "generation_kwh").alias(
                "offered_renewable"
            ),
        )
    )
    old, incoming = F.col("old"), F.col("offered")
    should_upsert = old.isNull() | (incoming > old)
    new_total = F.sum(F.greatest(old, incoming))
    new_renewable = F.when(should_upsert, F.col("offered_renewable")).otherwise(
        F.col("old_renewable")
    )
    return key_stats.groupBy(month_of("trading_date").alias("trading_month")).agg(
        F.count_if(old.isNull()).alias("inserted"),
        F.count_if(incoming > old).alias("raised"),
        F.count_if(incoming <= old).alias("ignored"),
        F.zeroifnull(F.sum(old)).alias("old_kwh"),
        new_total.alias("new_kwh"),
        percent(F.sum("old_renewable"), F.sum(old)).alias("old_renewable_pct"),
        percent(F.sum(new_renewable), new_total).alias("new_renewable_pct"),
    )
