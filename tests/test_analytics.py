"""Compare per-unit analytics with pure-Python reference implementations on edge-case readings."""

from datetime import date, timedelta
from itertools import groupby
from random import Random
from statistics import fmean, pstdev

import pytest

from meterflow.analytics import units
from meterflow.plans.unit_days import build_staged_unit_days
from tests.builders import make_day_readings, make_reading
from tests.compare import assert_same_rows, collect_sorted_rows

# The Saturday before a 50-period trading day (end of daylight saving time).
START = date(2024, 4, 6)
SLOTS = [
    (START + timedelta(day), period + 1)
    for day in range(20)
    for period in range(50 if day == 1 else 48)
]


def make_unit_days(frames, series: dict[str, list[float | None]]):
    rows = [
        make_reading(kwh, *slot, unit)
        for unit, values in series.items()
        for slot, kwh in zip(SLOTS, values)
        if kwh is not None
    ]
    return build_staged_unit_days(frames.staged(*rows))


def expected_clipping_stats(values: list[float]) -> tuple:
    inliers, passes = [kwh for kwh in values if kwh > 0], 0
    num_readings = len(inliers)
    while passes < 10 and max(inliers) > (
        threshold := fmean(inliers) + 3 * pstdev(inliers) + 0.001
    ):
        inliers, passes = [kwh for kwh in inliers if kwh <= threshold], passes + 1
    return (
        num_readings,
        num_readings - len(inliers),
        passes,
        fmean(inliers),
        max(inliers),
    )


def test_clipped_baselines_match_iterative_sigma_clipping(frames):
    rng = Random(0)
    series = {
        "single": [0.0, 3.0],
        "constant": [123456.789] * 500,
        "within the margin": [1.0] * 100 + [1.0005],
        "tied spikes": [1.0] * 100 + [50.0] * 3,
        "never settles": [1.0] * 100 + [100.0**n for n in range(1, 14)],
        **{
            f"U{n}": [round(rng.paretovariate(n), 1) for _ in SLOTS]
            for n in range(1, 9)
        },
    }
    expected = [
        (unit, *expected_clipping_stats(values)) for unit, values in series.items()
    ]
    assert {0, 1, 10} <= {row[3] for row in expected}
    unit_days_df = make_unit_days(frames, series | {"idle": [0.0]})
    assert_same_rows(
        collect_sorted_rows(units.clipped_baselines(unit_days_df)), expected
    )
    with pytest.raises(ValueError, match="not spikes"):
        units.clipped_baselines(unit_days_df, sigmas=0.5)


def test_flat_runs_match_sequential_scan_per_unit(frames):
    rng, series, expected = Random(0), {}, []
    for unit in "ABCDEF":
        spans = (
            [rng.choice([0.0, 7.5, None])] * rng.choice([1, 3, 5, 6, 70])
            for _ in range(40)
        )
        series[unit] = [kwh for span in spans for kwh in span]
        for kwh, run in groupby(zip(SLOTS, series[unit]), key=lambda pair: pair[1]):
            slots = [slot for slot, _ in run]
            if kwh is not None and len(slots) >= 6:
                kind = "stuck" if kwh else "idle"
                expected.append((unit, *slots[0], *slots[-1], len(slots), kwh, kind))
    assert_same_rows(
        collect_sorted_rows(units.flat_runs(make_unit_days(frames, series))), expected
    )


def test_ramp_rates_span_midnight_but_not_gaps(frames):
    series = {"A": [None] * 46 + [10.0, 4.0, 7.0, None, 100.0]}
    ramps_df = units.ramp_rates(make_unit_days(frames, series))
    assert collect_sorted_rows(ramps_df) == [("A", "202404", 2, 3.0, 6.0, 4.5)]


def test_interpolates_only_short_gaps_between_readings(frames):
    readings = make_day_readings([None, 0.0, *[None] * 4, 10.0, *[None] * 5, 1.0])
    estimates_df = units.gap_estimates(build_staged_unit_days(frames.staged(*readings)))
    assert collect_sorted_rows(estimates_df, "trading_period", "estimated_kwh") == [
        (3, 2),
        (4, 4),
        (5, 6),
        (6, 8),
    ]
