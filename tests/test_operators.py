from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.operators.components import connected_components
from meterflow.operators.joins import upsert_by_key
from meterflow.operators.regression import error_factor, fit_least_squares, predict
from meterflow.operators.reshape import merge_vectors, pack_periods, unpack_periods
from meterflow.operators.runs import merge_consecutive_spans
from meterflow.operators.selection import (
    max_row_values,
    deduplicate_by_max,
    select_max_readings,
)
from meterflow.schema import READING_KEY, UNIT_ATTRIBUTES, UNIT_DAY
from tests.builders import make_day_readings, make_reading
from tests.compare import assert_same_rows, collect_sorted_rows

KWH = "generation_kwh"


def make_conflicting_readings(seed: int) -> list[dict]:
    rng = Random(seed)
    return [
        make_reading(
            float(rng.randrange(3)),
            period=rng.choice([1, 2, 50]),
            unit=rng.choice([None, "", *"ABCDEFGHabcdefgh"]),
            fuel=rng.choice(["Gas", "Hydro"]),
            site_code=rng.choice([None, "", "S"]),
            tech_code=rng.choice([None, "T"]),
        )
        for _ in range(rng.choice([30, 400]))
    ]


def deduplicate_by_sorting(rows: list[dict]) -> list[tuple]:
    def sort_key(row: dict) -> list:
        return [
            -row[KWH],
            *((row[name] is None, row[name] or "") for name in UNIT_ATTRIBUTES),
        ]

    best_by_key = {}
    for row in sorted(rows, key=sort_key):
        best_by_key.setdefault(tuple(row[name] for name in READING_KEY), row)
    return [
        (*key, *(row[name] for name in UNIT_ATTRIBUTES), row[KWH])
        for key, row in best_by_key.items()
    ]


@pytest.mark.parametrize("seed", range(3))
def test_deduplication_strategies_match_sort_based_reference(frames, seed):
    rows = make_conflicting_readings(seed)
    staged_df = frames.staged(*rows).repartition(1 + 3 * seed)
    expected = deduplicate_by_sorting(rows)
    columns = *READING_KEY, *UNIT_ATTRIBUTES, KWH

    window_df = deduplicate_by_max(staged_df, READING_KEY, F.col(KWH), UNIT_ATTRIBUTES)
    vector_df = unpack_periods(
        select_max_readings(staged_df, UNIT_DAY, UNIT_ATTRIBUTES)
    )
    aggregate_df = staged_df.groupBy(*READING_KEY).agg(
        max_row_values(F.col(KWH), UNIT_ATTRIBUTES).alias("best"), F.max(KWH).alias(KWH)
    )
    for deduplicated_df in window_df, vector_df, aggregate_df.select("*", "best.*"):
        assert_same_rows(collect_sorted_rows(deduplicated_df, *columns), expected)


def test_pack_and_unpack_periods_round_trip(frames):
    staged_df = frames.staged(
        *make_day_readings([0.0, None, 2.5]), make_reading(7.0, period=50, unit=None)
    )
    unpacked_df = unpack_periods(pack_periods(staged_df, UNIT_DAY))
    assert collect_sorted_rows(unpacked_df, *READING_KEY, KWH) == collect_sorted_rows(
        staged_df, *READING_KEY, KWH
    )


@pytest.mark.parametrize("combine, first", [("max", 3.0), ("sum", 4.0)])
def test_merges_vectors_elementwise(frames, combine, first):
    packed_df = pack_periods(
        frames.staged(*make_day_readings([1.0, 2.0]), make_reading(3.0, unit="B")),
        UNIT_DAY,
    )
    merged = merge_vectors(packed_df, ["trading_date"], combine=combine).first()
    assert merged.readings == [first, 2.0, *[None] * 48]


def test_upsert_replaces_all_rows_per_key_and_is_null_safe(frames):
    existing_df = frames.staged(
        make_reading(1.0),
        make_reading(2.0),
        make_reading(3.0, unit="B"),
        make_reading(4.0, unit=None),
    )
    updates_df = frames.staged(
        make_reading(5.0), make_reading(6.0, unit=None), make_reading(6.0, unit=None)
    )
    result_df = upsert_by_key(existing_df, updates_df, ["gen_code"])
    assert collect_sorted_rows(result_df, "gen_code", KWH) == [
        ("A1", 5),
        ("B", 3),
        (None, 6),
        (None, 6),
    ]


def test_spans_merge_across_midnight_only_after_dst_adjusted_last_period(frames):
    period_by_date = {
        "2024-04-07": 50,
        "2024-06-01": 48,
        "2024-09-29": 46,
        "2025-04-06": 48,
    }
    next_dates = "2024-04-08", "2024-06-02", "2024-09-30", "2025-04-07"
    rows = [
        make_reading(day=day, period=period) for day, period in period_by_date.items()
    ]
    spans_df = frames.staged(*rows, *(make_reading(day=day) for day in next_dates))
    runs_df = merge_consecutive_spans(
        spans_df.withColumn("periods", F.lit(1)), ["gen_code"]
    )
    assert [
        length for _, length in collect_sorted_rows(runs_df, "start_date", "periods")
    ] == [2, 2, 2, 1, 1]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = Random(0).sample(range(200), 200)
    star = [(1500, node) for node in range(1000, 1500)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (9000, 9000)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 1501)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_least_squares_and_error_factor_match_numpy(spark):
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(40), rng.normal(size=(40, 2))])
    target = design @ [5, 2, -1] + rng.normal(size=40)
    weights, (rss,), *_ = np.linalg.lstsq(design, target)
    point = np.array([1, 3, -2])
    expected_factor = np.sqrt(1 + point @ np.linalg.inv(design.T @ design) @ point)

    df = spark.createDataFrame(
        np.column_stack([design[:, 1:], target]).tolist(), ["a", "b", "y"]
    )
    fit_df = fit_least_squares(df, "y", ["a", "b"]).withColumns(
        {"a": F.lit(3.0), "b": F.lit(-2.0)}
    )
    result = fit_df.select("*", predict(["a", "b"]), error_factor(["a", "b"])).first()
    assert [result.intercept, *result.coefficients] == pytest.approx(weights)
    assert [result.mse, *result[-2:]] == pytest.approx(
        [rss / 40, point @ weights, expected_factor]
    )


def test_ridge_penalty_shrinks_slope_but_not_intercept(spark):
    df = spark.range(-1, 2).selectExpr("id AS a", "3 * id + 4 AS y")
    fit = fit_least_squares(df, "y", ["a"], ridge=1.0).first()
    assert [fit.intercept, *fit.coefficients] == pytest.approx([4, 2])


def test_least_squares_ignores_constant_and_collinear_features(spark):
    df = spark.range(9).selectExpr(
        "id AS a", "2 * id AS twice", "1 AS flat", "3 * id + 4 AS y"
    )
    fit = fit_least_squares(df, "y", ["flat", "a", "twice"]).first()
    assert [fit.intercept, *fit.coefficients] == pytest.approx([4, 0, 3, 0])
