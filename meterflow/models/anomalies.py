"""Anomaly scoring to flag unit days for review before publication.

A unit's expected behaviour on a date is derived from its peers, the other units with the same fuel.
A day is anomalous when it deviates from both the peer baseline and the unit's own history. For
example, all wind farms being idle on a calm day is normal, but a single idle farm on a windy day is
anomalous, regardless of how much its output varies with the weather.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.fuel import UNKNOWN
from meterflow.functions.vectors import (
    slot_count,
    slot_mean,
    slot_quantile,
    slot_sum,
    slot_diffs,
)
from meterflow.runtime import materialize

# Weight of the fuel-level prior, in equivalent days of the unit's own history.
PRIOR_DAYS = 7
# Range from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563
# Lower bound on the spread, on each signal's scale.
_MIN_SPREAD = {"level": 0.1, "overshoot": 0.05, "frozen": 0.05}
# Levels are compared as ratios. Output below this fraction of a unit's usual level counts as idle.
_IDLE_THRESHOLD = 0.01
# Cap on a single peer's contribution, as a multiple of its usual level or capacity.
_PEER_LIMIT = {"level": 3.0, "overshoot": 0.5, "frozen": 1.0}

# Maps each signal to its (too high, too low) anomaly reasons. None means that side is not flagged.
SIGNALS = {
    "level": ("high_output", "low_output"),
    "overshoot": ("spike", None),
    "frozen": ("stuck_meter", None),
}


def score_days(unit_days: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Compute an anomaly score for each unit day. `unit_days` must have a known_fuel column.

    peer_score is the robust z-score of the day's residual from the peer baseline. own_score
    measures the deviation from the unit's own baseline. Each signal scores the smaller of the two,
    and the highest-scoring signal is reported. Days scoring at least `threshold` are anomalous.
    """
    days = materialize(_with_residuals(materialize(_compute_signals(unit_days))))
    top_signal = F.greatest(*map(_score_signal, SIGNALS))
    is_anomalous = F.col("worst.score") >= threshold
    return (
        days.join(_compute_unit_baselines(days), "gen_code")
        .withColumn("worst", top_signal)
        .select(
            "gen_code",
            "trading_date",
            "fuel_type",
            "total_kwh",
            "usual_kwh",
            "peers",
            "worst.own_score",
            "worst.peer_score",
            "worst.score",
            is_anomalous.alias("is_anomalous"),
            F.when(is_anomalous, F.col("worst.reason")).alias("reason"),
        )
    )


def _compute_signals(unit_days: DataFrame) -> DataFrame:
    """Compute daily signals, normalized by usual level, capacity and reading count respectively."""
    unit_window = Window.partitionBy("gen_code")
    daily_mean = slot_mean("readings")
    # Use percentiles within and across days so that spikes do not inflate the capacity estimate.
    daily_p90 = slot_quantile(
        F.sort_array(F.filter("readings", lambda kwh: kwh > 0)), 0.9
    )
    repeated_readings = F.zip_with(
        "readings",
        slot_diffs("readings"),
        lambda kwh, diff: F.when((kwh > 0) & (diff == 0), kwh),
    )
    usual_fuel = F.mode("known_fuel", deterministic=True).over(unit_window)
    scale_columns = {
        "capacity": F.percentile(daily_p90, 0.98).over(unit_window),
        "running_level": F.median(F.nullifzero(daily_mean)).over(unit_window),
        "total_kwh": slot_sum("readings"),
    }
    return unit_days.withColumns(scale_columns).select(
        "gen_code",
        "trading_date",
        F.coalesce("known_fuel", usual_fuel, F.lit(UNKNOWN)).alias("fuel_type"),
        "total_kwh",
        F.median("total_kwh").over(unit_window).alias("usual_kwh"),
        (daily_mean / F.col("running_level")).alias("level"),
        F.greatest(F.array_max("readings") / F.col("capacity") - 1, F.lit(0.0)).alias(
            "overshoot"
        ),
        (slot_count(repeated_readings) / slot_count("readings")).alias("frozen"),
    )


def _with_residuals(signals: DataFrame) -> DataFrame:
    """Scale each signal and add its residual from the peer mean.

    A unit that has never generated has no baseline level and is excluded from the peer mean level.
    """
    capped = {
        name: F.least(F.zeroifnull(name), F.lit(_PEER_LIMIT[name])) for name in SIGNALS
    }
    # One fuel can cover most units, so aggregate and join back to avoid skewed window partitions.
    fleet_totals = signals.groupBy("fuel_type", "trading_date").agg(
        (F.count("*") - 1).alias("peers"),
        *(F.sum(capped[name]).alias(f"fleet_{name}") for name in SIGNALS),
        *((F.count(name) - 1).alias(f"{name}_peers") for name in SIGNALS),
    )

    def scale_signal(name: str, value: Column) -> Column:
        return F.log(value + _IDLE_THRESHOLD) if name == "level" else value

    def compute_residual(name: str) -> Column:
        peer_mean = F.try_divide(F.col(f"fleet_{name}") - capped[name], f"{name}_peers")
        return scale_signal(name, F.col(name)) - F.zeroifnull(
            scale_signal(name, peer_mean)
        )

    return (
        signals.join(fleet_totals, ["fuel_type", "trading_date"])
        .withColumns(
            {
                f"{name}_residual": F.zeroifnull(compute_residual(name))
                for name in SIGNALS
            }
        )
        .withColumns(
            {name: F.zeroifnull(scale_signal(name, F.col(name))) for name in SIGNALS}
        )
    )


def _compute_unit_baselines(days: DataFrame) -> DataFrame:
    """Compute the centre and spread of each signal and its residual for each unit.

    Estimates are shrunk towards a prior, more strongly for units with less history. The prior for
    the spread is the median spread of units with the same fuel; for the centre it is 0, a normal day.
    """
    min_spreads = {
        f"{name}{suffix}": _MIN_SPREAD[name]
        for name in SIGNALS
        for suffix in ("", "_residual")
    }
    unit_stats = days.groupBy("gen_code").agg(
        F.count("*").alias("days"),
        F.mode("fuel_type", deterministic=True).alias("usual_fuel"),
        *(F.percentile(name, [0.1, 0.5, 0.9]).alias(name) for name in min_spreads),
    )
    spreads = {
        name: (F.col(name)[2] - F.col(name)[0]) / _DECILE_SPAN for name in min_spreads
    }
    fuel_stats = unit_stats.groupBy("usual_fuel").agg(
        F.sum("days").alias("fuel_days"),
        *(
            F.percentile_approx(spreads[name], 0.5).alias(f"fuel_{name}")
            for name in min_spreads
        ),
    )

    def shrink_to_prior(
        estimate: Column, count_col: str, prior: Column | float
    ) -> Column:
        return (estimate * F.col(count_col) + prior * PRIOR_DAYS) / (
            F.col(count_col) + PRIOR_DAYS
        )

    def estimate_spread(name: str) -> Column:
        fuel_prior = shrink_to_prior(
            F.col(f"fuel_{name}"), "fuel_days", min_spreads[name]
        )
        return F.greatest(
            shrink_to_prior(spreads[name], "days", fuel_prior), F.lit(min_spreads[name])
        )

    return unit_stats.join(fuel_stats, "usual_fuel").select(
        "gen_code",
        *(
            shrink_to_prior(F.col(name)[1], "days", 0.0).alias(f"{name}_centre")
            for name in min_spreads
        ),
        *(estimate_spread(name).alias(f"{name}_spread") for name in min_spreads),
    )


def _score_signal(name: str) -> Column:
    """Return a signal's scores and anomaly reason as a struct that sorts by score.

    Increases are measured against the unit's overall spread. Decreases use the residual spread if
    it is smaller, so that weather-driven variance cannot mask an outage.
    """
    high_reason, low_reason = SIGNALS[name]
    deviation, residual = (
        F.col(c) - F.col(f"{c}_centre") for c in (name, f"{name}_residual")
    )
    own_spread = F.col(f"{name}_spread")
    peer_spread = F.col(f"{name}_residual_spread")
    own_score = F.abs(deviation) / F.least(
        own_spread, F.when(deviation < 0, peer_spread)
    )
    peer_score = F.abs(residual) / peer_spread
    reason = F.when((deviation > 0) & (residual > 0), high_reason).when(
        (deviation < 0) & (residual < 0), low_reason
    )
    return F.struct(
        F.when(reason.isNull(), 0.0)
        .otherwise(F.least(own_score, peer_score))
        .alias("score"),
        own_score.alias("own_score"),
        peer_score.alias("peer_score"),
        reason.alias("reason"),
    )
