"""Seasonally adjusted long-term trends and forecasts.

Both models fit y = a + b t + c cos(2 pi t) + d sin(2 pi t), with t in years.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.dates import HISTORY
from meterflow.functions.calendar import month_of, month_start
from meterflow.functions.energy import kwh_to_gwh, percent, sum_of_fuels
from meterflow.functions.fuel import FUEL_TYPES, RENEWABLE
from meterflow.operators.regression import error_factor, fit_least_squares, predict
from meterflow.runtime import materialize

DAYS_PER_YEAR = 365.25
TERMS = ("years", "cosine", "sine")

# Minimum data required to separate trend from seasonality.
MIN_TREND_DAYS = 12
MIN_TREND_MONTHS_OF_YEAR = 4

# Acts as a prior that trend and seasonality are about twice the size of the monthly noise.
_RIDGE_PENALTY = 0.25
# Units are commissioned and retired even when the history is stable. This is the assumed standard
# deviation of that drift over a year: percentage points for the share, percent for a fuel.
_YEARLY_DRIFT = 2.0
_SHARE_SERIES = "renewable_pct"


def _regression_terms(day: Column) -> dict[str, Column]:
    years = F.datediff(day, F.lit(HISTORY.start)) / DAYS_PER_YEAR
    return dict(
        zip(
            TERMS,
            (years, F.cos(math.tau * years), F.sin(math.tau * years)),
            strict=True,
        )
    )


def fuel_trends(fuel_days: DataFrame) -> DataFrame:
    """Fit each fuel's trend and seasonal amplitude, in GWh per day, to its daily totals."""
    training_df = fuel_days.withColumns(
        {
            "gwh": kwh_to_gwh(F.col("total_kwh")),
            **_regression_terms(F.col("trading_date")),
        }
    )
    months_of_year = F.size(F.collect_set(F.month("trading_date"))).alias(
        "months_of_year"
    )
    models_df = fit_least_squares(
        training_df, "gwh", TERMS, by=["fuel_type"], extra=[months_of_year]
    )
    trend, cosine, sine = (F.col("coefficients")[i] for i in range(len(TERMS)))
    return models_df.filter(
        (F.col("observations") >= MIN_TREND_DAYS)
        & (F.col("months_of_year") >= MIN_TREND_MONTHS_OF_YEAR)
    ).select(
        "fuel_type",
        F.col("observations").cast("int").alias("days"),
        F.col("target_mean").alias("mean_gwh"),
        trend.alias("trend_per_year"),
        F.hypot(cosine, sine).alias("seasonal_amplitude"),
        F.sqrt("mse").alias("rmse"),
    )


def fuel_mix_outlook(fuel_days: DataFrame, months: int = 12) -> DataFrame:
    """Forecast energy per fuel and the renewable share for the `months` after the data ends.

    Fuels are fitted to their daily mean in each month, so partially loaded months do not bias the
    fit downwards. The share is derived from the fuel forecasts. The 95% prediction intervals are
    sized by the errors from backtesting the forecast from every past month. The same model is used
    for any length of history; a short history only widens the interval. With a single month, the
    share's interval is 0 to 100 and high_gwh is null.
    """
    series_df = materialize(_build_monthly_series(fuel_days))
    forecasts_df = _project_series(series_df, months).join(
        series_df, ["series", "month"], "left"
    )
    outlook_df = (
        forecasts_df.withColumn("margin", _prediction_margin())
        .filter("is_latest")
        .withColumns(
            {
                "low": F.greatest(F.col("fitted") - F.col("margin"), F.lit(0.0)),
                "high": F.col("fitted") + F.col("margin"),
            }
        )
    )
    month_window = Window.partitionBy("month")
    days_in_month = F.day(F.last_day("month"))
    is_share = F.col("series") == _SHARE_SERIES
    share = F.max(F.when(is_share, F.struct("fitted", "low", "high"))).over(
        month_window
    )
    return (
        outlook_df.withColumn("share", share)
        .filter(~is_share)
        .select(
            month_of("month").alias("trading_month"),
            "months_ahead",
            F.col("series").alias("fuel_type"),
            (F.col("fitted") * days_in_month).alias("projected_gwh"),
            (F.col("low") * days_in_month).alias("low_gwh"),
            (F.col("high") * days_in_month).alias("high_gwh"),
            percent(F.col("fitted"), F.sum("fitted").over(month_window)).alias(
                "share_pct"
            ),
            F.col("share.fitted").alias("renewable_pct"),
            F.col("share.low").alias("renewable_low_pct"),
            F.least("share.high", F.lit(100.0)).alias("renewable_high_pct"),
        )
    )


def _build_monthly_series(fuel_days: DataFrame) -> DataFrame:
    """Build a monthly time series for each fuel (0 where absent) and for the renewable share.

    All-zero months are treated as metering outages and excluded.
    """
    day_count = F.size(F.collect_set("trading_date"))
    share = percent(sum_of_fuels(RENEWABLE, "total_kwh"), F.sum("total_kwh"))
    monthly_df = fuel_days.groupBy(month_start("trading_month").alias("month")).agg(
        *(
            (kwh_to_gwh(sum_of_fuels([fuel], "total_kwh")) / day_count).alias(fuel)
            for fuel in FUEL_TYPES
        ),
        share.alias(_SHARE_SERIES),
    )
    return (
        monthly_df.withColumn("last_month", F.max("month").over(Window.partitionBy()))
        .filter(F.col(_SHARE_SERIES).isNotNull())
        .unpivot(
            ["month", "last_month"], [*FUEL_TYPES, _SHARE_SERIES], "series", "value"
        )
    )


def _project_series(series_df: DataFrame, months: int) -> DataFrame:
    """Compute rolling-origin forecasts for every series, using only the data up to each origin."""
    origins = F.sequence("month", "last_month", F.make_ym_interval(months=F.lit(1)))
    training_df = (
        series_df.filter(F.col("series") != _SHARE_SERIES)
        .withColumns(
            {"origin": F.explode(origins), **_regression_terms(F.col("month"))}
        )
        .withColumn("is_latest", F.col("origin") == F.col("last_month"))
    )
    models_df = fit_least_squares(
        training_df,
        "value",
        TERMS,
        by=["series", "origin", "is_latest"],
        ridge=_RIDGE_PENALTY,
    )
    keys = ["origin", "is_latest", "observations", "months_ahead", "month"]
    fuel_forecasts_df = (
        models_df.filter("target_mean > 0")
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumn("month", F.add_months("origin", "months_ahead"))
        .withColumns(_regression_terms(F.col("month")))
        .select(
            *keys, "series", F.greatest(predict(TERMS), F.lit(0.0)), error_factor(TERMS)
        )
        .toDF(*keys, "fuel_type", "fitted", "factor")
    )
    share = percent(sum_of_fuels(RENEWABLE, "fitted"), F.sum("fitted"))
    share_forecasts_df = fuel_forecasts_df.groupBy(keys).agg(
        F.lit(_SHARE_SERIES), share, F.max("factor")
    )
    return fuel_forecasts_df.union(share_forecasts_df).withColumnRenamed(
        "fuel_type", "series"
    )


def _prediction_margin() -> Column:
    """Return the half-width of the 95% prediction interval, from backtest errors and drift.

    Origins with a longer history get more weight because they best resemble the latest origin.
    Errors in adjacent months are correlated, so only every second month counts as a degree of
    freedom.
    """
    series_window = Window.partitionBy("series")
    scaled_error = (F.col("value") - F.col("fitted")) / F.col("factor")
    weight = F.when(scaled_error.isNotNull(), F.col("observations") ** 2)
    weighted_rmse = F.sqrt(
        F.sum(weight * scaled_error**2).over(series_window)
        / F.sum(weight).over(series_window)
    )
    dof = F.greatest(F.col("observations") / 2, F.lit(1.0))
    drift_scale = F.when(F.col("series") == _SHARE_SERIES, 1.0).otherwise(
        F.col("fitted") / 100
    )
    drift = _YEARLY_DRIFT * drift_scale * F.sqrt(F.col("months_ahead") / 12)
    return _t_quantile(dof) * F.hypot(weighted_rmse * F.col("factor"), drift)


def _t_quantile(dof: Column) -> Column:
    """Approximate Student's t 97.5% quantile by a series in 1 / dof, within 4% for dof >= 1."""
    return 1.96 + 2.372 / dof + 2.823 / dof**2 + 2.556 / dof**3 + 3.0 / dof**4
