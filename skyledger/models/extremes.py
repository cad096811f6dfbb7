"""Predict extreme weather without using the weather code."""

import math
from datetime import date

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from skyledger.models.features import with_features

# Extreme codes cover snow and thunderstorms, so precipitation other than steady rain is a strong predictor.
FEATURES = (
    "temperature_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "precipitation - rain",
    "wind_speed_10m",
    "wind_gusts_10m",
    "visibility",
)

# Lower than any real value, so a single tree split isolates missing values.
_MISSING_SENTINEL = -1e6

# MLlib stores a task's training rows as one block of objects, ten times the size of the source Parquet data.
_ROWS_PER_TASK = 250_000


def impute_extreme_flag(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict the extreme weather flag for rows that have no weather code or were ingested on or after ``cutoff``.

    A decision tree trained on the remaining rows estimates the probability of extreme weather. A tree is a good fit
    because weather codes are themselves defined by thresholds on the measures.
    """
    labelled_df = silver.withColumn("label", col("is_extreme_weather").cast("double"))
    is_training_row = isnotnull("weather_code") & (col("ingest_day") < cutoff)
    train_df = labelled_df.filter(is_training_row)
    scored_df = with_features(
        labelled_df.filter(~is_training_row), FEATURES, _MISSING_SENTINEL
    )
    num_partitions = math.ceil(train_df.count() / _ROWS_PER_TASK)
    if num_partitions > 1:
        # Sort so the sample used to choose split thresholds is deterministic across runs.
        train_df = train_df.repartition(num_partitions, "id").sortWithinPartitions("id")
    if not num_partitions:
        scored_df = scored_df.withColumn("prediction", lit(0.0))
    else:
        tree = DecisionTreeRegressor(
            maxDepth=8, maxBins=128, minInstancesPerNode=3, seed=0
        )
        scored_df = tree.fit(
            with_features(train_df, FEATURES, _MISSING_SENTINEL)
        ).transform(scored_df)
    return scored_df.selectExpr(
        "id",
        "if(weather_code IS NULL, NULL, is_extreme_weather) AS actual_extreme",
        "prediction > 0.5 AS predicted_extreme",
    )
