"""Validate the models against NumPy references, synthetic patterns and held-out dates."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from math import cos, tau
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from meterflow.models import forecast, fuels, queries, shapes, trends
from meterflow.models.queries import HOLD_OUT_FROM
from meterflow.operators.selection import deduplicate_by_max
from meterflow.plans.facts import build_facts
from meterflow.plans.marts import aggregate_fuel_days, renewable_ratio
from meterflow.plans.unit_days import known_fuel, build_staged_unit_days
from meterflow.runtime import materialize, run_concurrently
from meterflow.sources.inputs import read_staged
from tests.builders import make_day_readings, make_reading
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.deliveries import write_input_tables


@pytest.fixture(params=["delivery", "odd_delivery"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def unit_days(spark, input_dir):
    return build_staged_unit_days(read_staged(spark, input_dir), known_fuel())


def test_fuel_trends_match_numpy_least_squares(spark, tables):
    series_sql = """
        SELECT fuel_type, list(trading_date - DATE '2018-01-01'), list(kwh / 1e6)
        FROM (SELECT fuel_type, trading_date, sum(generation_kwh) AS kwh FROM facts GROUP BY ALL)
        GROUP BY ALL
        HAVING count(*) >= 12 AND count(DISTINCT month(trading_date)) >= 4
    """
    expected = []
    for fuel, days, gwh in fetch_sql_rows(tables, series_sql):
        years = np.array(days) / 365.25
        design = np.column_stack(
            [years**0, years, np.cos(tau * years), np.sin(tau * years)]
        )
        (_, trend, *seasonal_coefs), (rss,), *_ = np.linalg.lstsq(design, gwh)
        rmse = np.sqrt(rss / len(days))
        expected.append(
            (fuel, len(days), np.mean(gwh), trend, np.hypot(*seasonal_coefs), rmse)
        )
    assert expected
    assert_same_rows(
        collect_sorted_rows(queries.fuel_trend_model(spark, tables)), expected
    )


def test_outlook_intervals_cover_held_out_year(spark, tmp_path):
    def daily_gwh(fuel: str, month: int) -> float:
        return {"Wind": 10 + month / 4, "Gas": 20 + 5 * cos(tau * month / 12)}[fuel]

    rng = Random(0)
    months = [date(2021 + n // 12, n % 12 + 1, 1) for n in range(49)]
    rows = [
        make_reading(
            1e6 * rng.gauss(daily_gwh(fuel, n), 0.3), months[n], unit=unit, fuel=fuel
        )
        for n in range(36)
        for unit, fuel in (("W", "Wind"), (None, "Gas"))
        if n != 20
    ]
    input_dir = write_input_tables(
        tmp_path, staged_readings=[*rows, *rows, make_reading(0.0, months[20])]
    )
    outlook = queries.renewable_share_outlook(spark, input_dir).collect()

    assert len(outlook) == 24
    for row in outlook:
        n = 35 + row.months_ahead
        gwh = daily_gwh(row.fuel_type, n) * (months[n + 1] - months[n]).days
        share = (
            100 * daily_gwh("Wind", n) / (daily_gwh("Wind", n) + daily_gwh("Gas", n))
        )
        assert row.trading_month == f"{months[n]:%Y%m}"
        assert 0.9 * gwh < row.low_gwh < gwh < row.high_gwh < 1.1 * gwh
        assert (
            share - 5
            < row.renewable_low_pct
            < share
            < row.renewable_high_pct
            < share + 5
        )


def test_outlook_interval_coverage_in_rolling_origin_backtest(spark, delivery):
    staged_df = read_staged(spark, Path(delivery).with_name("sf0.1"))
    fuel_days_df = materialize(aggregate_fuel_days(build_facts(staged_df)))
    actual = dict(
        collect_sorted_rows(
            renewable_ratio(fuel_days_df), "trading_month", "renewable_pct"
        )
    )

    def predict_intervals(origin: str) -> set[tuple]:
        outlook_df = trends.fuel_mix_outlook(
            fuel_days_df.filter(fuel_days_df.trading_month <= origin)
        )
        return set(
            collect_sorted_rows(
                outlook_df, "trading_month", "renewable_low_pct", "renewable_high_pct"
            )
        )

    outlooks = run_concurrently(
        spark,
        *(partial(predict_intervals, origin) for origin in sorted(actual)[2:-1:2]),
    )
    held_out = [
        interval
        for intervals in outlooks
        for interval in intervals
        if actual.get(interval[0])
    ]
    assert (
        np.mean([low <= actual[month] <= high for month, low, high in held_out]) >= 0.9
    )
    widths = [
        np.mean([high - low for _, low, high in intervals]) for intervals in outlooks
    ]
    assert widths[-1] < min(widths[0], 25)


def test_outlook_shares_sum_to_100_for_each_month(spark, tables):
    monthly_totals = Counter()
    for row in queries.renewable_share_outlook(spark, tables).collect():
        monthly_totals[row.months_ahead] += row.share_pct
        assert 0 <= row.low_gwh <= row.projected_gwh <= row.high_gwh
        assert (
            0
            <= row.renewable_low_pct
            <= row.renewable_pct
            <= row.renewable_high_pct
            <= 100
        )
    assert monthly_totals == pytest.approx(dict.fromkeys(range(1, 13), 100))


def test_cluster_distances_are_measured_from_saved_centroids(
    spark, tables, delivery, tmp_path
):
    complete_days_sql = """
        SELECT gen_code, trading_date, list(generation_kwh ORDER BY trading_period)
        FROM facts WHERE gen_code IS NOT NULL
        GROUP BY ALL HAVING count(*) = 48 AND max(trading_period) = 48 AND max(generation_kwh) > 0
    """
    days = sorted(fetch_sql_rows(tables, complete_days_sql))
    assignments = collect_sorted_rows(
        shapes.cluster_days(unit_days(spark, tables), str(tmp_path))
    )
    assert [row[:2] for row in assignments] == [day[:2] for day in days]

    readings, (totals, labels, distances) = (
        np.array([d[2] for d in days]),
        list(zip(*assignments))[2:],
    )
    normalized, labels = readings / np.linalg.norm(
        readings, axis=1, keepdims=True
    ), np.array(labels)
    centroids = np.array(
        [normalized[labels == label].mean(axis=0) for label in range(6)]
    )
    saved_centroids = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/mean_shapes"), "cluster_no", "shape"
    )
    assert np.allclose([shape for _, shape in saved_centroids], centroids)
    assert np.allclose(totals, readings.sum(axis=1))
    assert np.allclose(
        distances, np.linalg.norm(normalized - centroids[labels], axis=1)
    )
    if tables == delivery:
        assert (
            np.square(distances).sum()
            <= np.square(normalized - normalized.mean(axis=0)).sum() / 2
        )


def test_shape_clustering_is_scale_invariant(frames, tmp_path):
    curves = {"flat": [1.0] * 48, "evening": [0.0] * 36 + [3.0] * 12}
    rows = [
        row
        for day in range(1, 29)
        for unit, curve in curves.items()
        for row in make_day_readings(
            [kwh * day / 7 for kwh in curve], date(2024, 2, day), unit=unit
        )
    ]
    clusters_df = shapes.cluster_days(
        build_staged_unit_days(frames.staged(*rows[:-1])), str(tmp_path)
    )
    assert set(collect_sorted_rows(clusters_df, "gen_code", "cluster_no")) == {
        ("flat", 0),
        ("evening", 1),
    }


def test_predicts_fuel_for_held_out_and_unlabelled_days(spark, tables):
    expected_sql = f"""
        SELECT gen_code, trading_date, min(nullif(fuel_type, 'Unknown')) AS known_fuel
        FROM staged_readings WHERE gen_code IS NOT NULL
        GROUP BY ALL HAVING trading_date >= '{HOLD_OUT_FROM}' OR known_fuel IS NULL
    """
    training_fuels_sql = f"SELECT DISTINCT fuel_type FROM staged_readings WHERE trading_date < '{HOLD_OUT_FROM}'"
    training_fuels = {
        fuel for (fuel,) in fetch_sql_rows(tables, training_fuels_sql)
    } - {"Unknown"}
    predictions = collect_sorted_rows(queries.infer_unknown_fuel(spark, tables))
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(tables, expected_sql)
    )
    assert all(
        fuel in training_fuels and 0 <= confidence <= 1
        for *_, fuel, confidence in predictions
    )


def test_saved_classifier_beats_majority_class_baseline(spark, delivery, tmp_path):
    unit_days_df = unit_days(spark, delivery)
    predictions = collect_sorted_rows(
        fuels.infer_fuels(unit_days_df, HOLD_OUT_FROM, str(tmp_path))
    )
    pairs = [(label, predicted) for _, _, label, predicted, _ in predictions if label]
    accuracy = 100 * sum(label == predicted for label, predicted in pairs) / len(pairs)
    baseline_accuracy = (
        100 * max(Counter(label for label, _ in pairs).values()) / len(pairs)
    )
    assert accuracy >= baseline_accuracy + 25
    evaluation_df = spark.read.parquet(f"{tmp_path}/evaluation")
    assert_same_rows(
        collect_sorted_rows(evaluation_df), [(len(pairs), accuracy, baseline_accuracy)]
    )

    model = RandomForestClassificationModel.load(f"{tmp_path}/forest")
    assert set(predictions) <= set(
        collect_sorted_rows(
            fuels.classify(fuels.build_day_features(unit_days_df), model)
        )
    )


def test_forecasts_every_held_out_reading_with_previous_day_value(spark, tables):
    expected_sql = f"""
        SELECT gen_code, now.trading_date, trading_period, now.generation_kwh, was.generation_kwh
        FROM facts AS now JOIN facts AS was USING (gen_code, trading_period)
        WHERE now.trading_date = was.trading_date + 1 AND now.trading_date >= '{HOLD_OUT_FROM}'
    """
    predictions = collect_sorted_rows(queries.forecast_unit_output(spark, tables))
    assert_same_rows(
        [row[:5] for row in predictions], fetch_sql_rows(tables, expected_sql)
    )
    assert all(0 <= row[5] < np.inf for row in predictions)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_naive_previous_day_baseline(spark, delivery, tmp_path, scale):
    unit_days_df = unit_days(spark, Path(delivery).with_name(scale))
    rows = collect_sorted_rows(
        forecast.backtest(unit_days_df, HOLD_OUT_FROM, str(tmp_path))
    )
    actual, *predictions = np.array([row[3:] for row in rows]).T
    naive_rmse, model_rmse = (
        np.sqrt(np.mean((predicted - actual) ** 2)) for predicted in predictions
    )
    assert model_rmse <= 0.95 * naive_rmse
    evaluation_df = spark.read.parquet(f"{tmp_path}/evaluation")
    assert_same_rows(
        collect_sorted_rows(evaluation_df), [(len(rows), model_rmse, naive_rmse)]
    )


def test_forecast_has_no_leakage_from_target_date_or_later(frames, tmp_path):
    def run_backtest(future_factor: float) -> list[tuple]:
        rng, rows = Random(0), []
        for n in range(-9, 4):
            factor = future_factor if n >= 2 else 1.0
            values = [factor * rng.random() for _ in range(48)]
            rows += make_day_readings(values, HOLD_OUT_FROM + timedelta(n))
        unit_days_df = build_staged_unit_days(frames.staged(*rows))
        predictions_df = forecast.backtest(
            unit_days_df, HOLD_OUT_FROM, str(tmp_path / str(future_factor))
        )
        return collect_sorted_rows(
            predictions_df, "trading_date", "trading_period", "forecast_kwh"
        )

    baseline = run_backtest(1.0)
    perturbed = run_backtest(50.0)
    unaffected_count = 3 * 48
    assert_same_rows(baseline[:unaffected_count], perturbed[:unaffected_count])
    assert baseline[unaffected_count:] != perturbed[unaffected_count:]


@pytest.fixture(scope="module")
def days_with_gaps(frames):
    rng = Random(0)
    rows = make_day_readings([0.0] * 48, HOLD_OUT_FROM, unit="idle")
    for unit, fill_rate in {"full": 1.0, "patchy": 0.6, "sparse": 0.05}.items():
        for n in rng.sample(range(-20, 4), 20):
            values = [
                rng.random() if rng.random() < fill_rate else None for _ in range(50)
            ]
            rows += make_day_readings(values, HOLD_OUT_FROM + timedelta(n), unit=unit)
    return materialize(build_staged_unit_days(frames.staged(*rows)))


def test_latest_features_match_most_recent_training_features(days_with_gaps):
    latest_df = forecast.build_latest_features(days_with_gaps)
    training_df = forecast.build_next_day_features(days_with_gaps)
    expected_df = deduplicate_by_max(
        training_df, ["gen_code", "trading_period"], training_df.trading_date
    )
    assert_same_rows(
        collect_sorted_rows(latest_df),
        collect_sorted_rows(expected_df, *latest_df.columns),
    )


def test_backtest_does_not_materialize_training_rows(spark, days_with_gaps, tmp_path):
    predictions_df = forecast.backtest(days_with_gaps, HOLD_OUT_FROM, str(tmp_path))
    assert (
        spark.read.parquet(*predictions_df.inputFiles()).count()
        == predictions_df.count()
        > 0
    )


def test_partition_size_stays_bounded_as_unit_count_grows(frames, monkeypatch):
    monkeypatch.setattr(forecast, "DAYS_PER_TASK", 50)
    for num_units in 600, 2400:
        unit_days_df = build_staged_unit_days(
            frames.staged(*(make_reading(unit=f"U{n}") for n in range(num_units)))
        )
        partition_sizes = Counter(
            collect_sorted_rows(
                forecast.build_next_day_features(unit_days_df).selectExpr(
                    "spark_partition_id()"
                )
            )
        )
        assert (
            partition_sizes.total() == num_units
            and max(partition_sizes.values()) <= 100
        )


def test_saved_model_forecasts_all_periods_for_next_day_and_historical_day(
    spark, tables
):
    expected_sql = """
        WITH named AS (FROM facts WHERE gen_code IS NOT NULL),
        slots AS (
            SELECT DISTINCT gen_code, trading_date + 1 AS day,
                unnest(range(1, 49)) AS trading_period
            FROM named
            WHERE trading_date IN ('2024-02-29', (SELECT max(trading_date) FROM named))
        ),
        was AS (SELECT *, trading_date + 1 AS day FROM named),
        now AS (SELECT *, trading_date AS day FROM named)
        SELECT gen_code, day, trading_period, was.generation_kwh, now.generation_kwh
        FROM slots
        LEFT JOIN was USING (gen_code, day, trading_period)
        LEFT JOIN now USING (gen_code, day, trading_period)
    """
    rows = collect_sorted_rows(queries.predict_from_saved_model(spark, tables))
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(tables, expected_sql))
    assert all(0 <= row[5] < np.inf for row in rows)
    naive, actual, predicted = np.array([row[3:] for row in rows if None not in row]).T
    assert len(actual) < 1000 or np.linalg.norm(predicted - actual) <= np.linalg.norm(
        naive - actual
    )


def test_flags_anomalies_despite_daily_fleet_output_variation(spark, tmp_path):
    rng, rows, injected = Random(0), [], {}
    for fuel, volatility in {"Wind": 0.8, "Solar": 0.5, "Geothermal": 0.02}.items():
        for n in range(80):
            day = date(2024, 1, 1) + timedelta(n)
            fleet_level = rng.lognormvariate(0, volatility)
            for k in range(6):
                unit_level = (
                    (k + 1) * fleet_level * rng.lognormvariate(0, volatility / 3)
                )
                kwh = [
                    min(unit_level, 3 * (k + 1)) * rng.uniform(80, 120)
                    for _ in range(24)
                ]
                if n % 16 == k:
                    faults = {"low_output": [0.0] * 24, "stuck_meter": kwh[:1] * 24}
                    faults["spike"] = [2000.0 * (k + 1), *kwh[1:]]
                    injected[f"{fuel}{k}", day], kwh = rng.choice(list(faults.items()))
                rows += make_day_readings(kwh, day, unit=f"{fuel}{k}", fuel=fuel)

    scored_df = queries.anomalous_unit_days(
        spark, write_input_tables(tmp_path, staged_readings=rows)
    )
    flagged = set(
        collect_sorted_rows(
            scored_df.filter("is_anomalous"), "gen_code", "trading_date", "reason"
        )
    )
    assert {(*key, reason) for key, reason in injected.items()} <= flagged
    assert len(flagged) <= 1.05 * len(injected)


@pytest.mark.parametrize("age", [1, 3, 6])
def test_flags_spike_on_new_unit(spark, tmp_path, age):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(age)]
    rows = [row for day in days for row in make_day_readings([100.0, 101.0] * 24, day)]
    input_dir = write_input_tables(
        tmp_path, staged_readings=[*rows, make_reading(1e6, days[-1])]
    )
    flagged_df = queries.anomalous_unit_days(spark, input_dir).filter("is_anomalous")
    assert collect_sorted_rows(flagged_df, "trading_date") == [(days[-1],)]


def test_flags_injected_faults_but_not_fleet_wide_low_output(spark, tmp_path):
    rng = Random(0)
    days = [date(2024, 1, 1) + timedelta(n) for n in range(60)]
    calm_range, windy_range = (0, 2), (80, 120)
    readings = {
        (unit, day): [
            rng.uniform(*(calm_range if day == days[30] else windy_range))
            for _ in range(48)
        ]
        for unit in ("A", "B", "C", "D", "E", None)
        for day in days
    }
    readings["A", days[10]] = [0.0] * 48
    readings["B", days[20]][7] = 900.0
    readings["C", days[40]] = [100.0] * 48
    readings["D", days[50]] = readings["D", days[50]][:20]
    readings["new", days[59]] = [0.0]
    rows = [
        r
        for (u, day), kwh in readings.items()
        for r in make_day_readings(kwh, day, unit=u, fuel="Wind")
    ]

    scored_df = queries.anomalous_unit_days(
        spark, write_input_tables(tmp_path, staged_readings=rows)
    )
    assert scored_df.filter("score >= 0").count() == 5 * len(days) + 1
    assert collect_sorted_rows(
        scored_df.filter("is_anomalous"), "gen_code", "trading_date", "reason"
    ) == [
        ("A", days[10], "low_output"),
        ("B", days[20], "spike"),
        ("C", days[40], "stuck_meter"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.fuel_trend_model,
        queries.renewable_share_outlook,
        queries.daily_shape_clusters,
        queries.infer_unknown_fuel,
        queries.forecast_unit_output,
        queries.predict_from_saved_model,
        queries.anomalous_unit_days,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_delivery, query):
    assert query(spark, empty_delivery).collect() == []
