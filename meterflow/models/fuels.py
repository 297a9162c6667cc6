"""Classify a unit's fuel type from one day's readings, for days with an unmapped fuel code."""

import math
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.energy import percent
from meterflow.functions.fuel import KNOWN_FUELS
from meterflow.functions.vectors import slot_mean, slot_quantile, slot_diffs
from meterflow.runtime import create_local_df, materialize, run_concurrently
from meterflow.schema import DATE, DOUBLE, NORMAL_PERIODS, TEXT, struct

_BLOCK_PERIODS = 6
_RANDOM_FOREST_PARAMS = {
    "numTrees": 20,
    "maxDepth": 8,
    "minInstancesPerNode": 2,
    "seed": 7,
}
_PREDICTIONS_SCHEMA = struct(
    gen_code=TEXT,
    trading_date=DATE,
    known_fuel=TEXT,
    predicted_fuel=TEXT,
    confidence=DOUBLE,
)


def build_day_features(unit_days: DataFrame) -> DataFrame:
    """Replace each day's readings with `measures`, an array of level, variability and time features.

    Features use only that day's readings and date. Missing feature values are imputed as -1.
    """
    days = unit_days.withColumns(
        {
            "ranked": F.sort_array(F.array_compact("readings")),
            "jumps": F.sort_array(
                F.array_compact(F.transform(slot_diffs("readings"), F.abs))
            ),
        }
    ).withColumn("high", slot_quantile("ranked", 0.95))

    def normalize(kwh: Column) -> Column:
        return F.try_divide(kwh, "high")

    block_starts = range(1, NORMAL_PERIODS, _BLOCK_PERIODS)
    features = F.array(
        F.log1p("high"),
        F.log1p(slot_mean("ranked")),
        F.size(F.array_remove("ranked", 0.0)) / F.size("ranked"),
        *(
            normalize(slot_quantile("ranked", quantile))
            for quantile in (0.05, 0.25, 0.5, 0.75)
        ),
        *(
            normalize(slot_quantile("jumps", quantile))
            for quantile in (0.5, 0.75, 0.95)
        ),
        *(
            normalize(slot_mean(F.slice("readings", p, _BLOCK_PERIODS)))
            for p in block_starts
        ),
        F.cos(F.month("trading_date") * (math.tau / 12)),
    )
    imputed_features = F.transform(
        features, lambda feature: F.coalesce(feature, F.lit(-1.0))
    )
    return days.withColumn("measures", imputed_features).drop(
        "readings", "ranked", "jumps", "high"
    )


def train_classifier(features: DataFrame) -> RandomForestClassificationModel:
    """Fit a random forest to the rows from `build_day_features` that have a known_fuel."""
    label = F.array_position(F.lit(list(KNOWN_FUELS)), F.col("known_fuel")) - 1
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(KNOWN_FUELS)}}
    training_data = features.filter(F.col("known_fuel").isNotNull()).select(
        array_to_vector("measures").alias("features"),
        label.cast("double").alias("label", metadata=label_metadata),
    )
    if training_data.isEmpty():
        raise ValueError("there are no unit days with a known fuel to learn from")
    return RandomForestClassifier(**_RANDOM_FOREST_PARAMS).fit(training_data)


def classify(features: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Return the predicted_fuel and its confidence for each row from `build_day_features`."""
    scored = model.transform(
        features.withColumn("features", array_to_vector("measures"))
    )
    return scored.select(
        "gen_code",
        "trading_date",
        "known_fuel",
        F.get(F.lit(list(KNOWN_FUELS)), F.col("prediction").cast("int")).alias(
            "predicted_fuel"
        ),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row comparing accuracy on labelled days with the majority-class baseline."""
    counts_by_fuel = (
        predictions.filter(F.col("known_fuel").isNotNull())
        .groupBy("known_fuel")
        .agg(
            F.count("*").alias("days"),
            F.count_if(F.col("predicted_fuel") == F.col("known_fuel")).alias("right"),
        )
    )
    return counts_by_fuel.agg(
        F.sum("days").alias("held_out_days"),
        percent(F.sum("right"), F.sum("days")).alias("accuracy_pct"),
        percent(F.max("days"), F.sum("days")).alias("commonest_fuel_pct"),
    )


def infer_fuels(
    unit_days: DataFrame, hold_out_from: date, model_path: str
) -> DataFrame:
    """Train on days before `hold_out_from`, then predict the held-out and all unlabelled days.

    `unit_days` must have a known_fuel column. The `forest` and its `evaluation` on the held-out
    days are saved under `model_path`, which must not already contain a model.
    """
    features = materialize(build_day_features(unit_days))
    if features.isEmpty():
        return create_local_df(features.sparkSession, [], _PREDICTIONS_SCHEMA)
    is_held_out = F.col("trading_date") >= hold_out_from
    model = train_classifier(features.filter(~is_held_out))
    predictions = classify(
        features.filter(is_held_out | F.col("known_fuel").isNull()), model
    )
    evaluation = accuracy_report(predictions)
    run_concurrently(
        features.sparkSession,
        lambda: model.save(f"{model_path}/forest"),
        lambda: evaluation.write.parquet(f"{model_path}/evaluation"),
    )
    return predictions
