"""Temperature models: next-day mean prediction and per-city forecast bias correction."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    expr,
    first,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    zeroifnull,
)

from skyledger.functions.exact import exact_mean
from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.times import hour_of_day, is_on_the_hour
from skyledger.models.features import with_features
from skyledger.operators.keys import salted_join
from skyledger.operators.locations import get_listed_cities
from skyledger.session import checkpoint

# Shrinkage weight: a city's own errors outweigh the global mean error once it has more matched pairs than this.
_PRIOR_PAIRS = 4


def aggregate_complete_days(readings: DataFrame) -> DataFrame:
    """Compute the mean ``temperature`` and its evening and night deltas for city days with 24 plausible hours."""
    return (
        readings.filter(
            is_on_the_hour("date") & is_plausible_temperature("temperature_2m")
        )
        .withColumn("hour", hour_of_day("date"))
        .groupBy("city", "day")
        .agg(
            count("*").alias("hours"),
            exact_mean("temperature_2m").alias("temperature"),
            exact_mean("if(hour BETWEEN 16 AND 20, temperature_2m, NULL)").alias(
                "evening"
            ),
            exact_mean("if(hour > 20, temperature_2m, NULL)").alias("night"),
        )
        .filter("hours = 24")
        .selectExpr(
            "city",
            "day",
            "temperature",
            "evening - temperature AS evening",
            "night - temperature AS night",
        )
    )


def predict_next_day(readings: DataFrame, cutoff: date) -> DataFrame:
    """Predict the mean temperature of each city day from ``cutoff`` onwards that follows a complete day.

    A single linear model for all cities predicts the day-over-day change. Its features are the deviations of the
    daily, evening and night values from the city's expanding mean, which avoids leaking future data.
    ``actual_temperature`` is null until the predicted day is itself complete.
    """
    window = Window.partitionBy("city").orderBy("day_number")
    input_cols = ["temperature", "evening", "night"]
    deviations = {
        f"unusual_{name}": col(name) - avg(name).over(window) for name in input_cols
    }
    examples = checkpoint(
        aggregate_complete_days(readings)
        .withColumn("day_number", unix_date("day"))
        .withColumns(
            {
                **deviations,
                "actual_temperature": first("temperature").over(
                    window.rangeBetween(1, 1)
                ),
            }
        )
        .withColumns(
            {
                "day": date_add("day", 1),
                "label": expr("actual_temperature - temperature"),
            }
        )
    )
    examples = with_features(examples, deviations)
    training = examples.filter(isnotnull("label") & (col("day") < cutoff))
    scored = examples.filter(col("day") >= cutoff)
    if training.isEmpty():
        scored = scored.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(regParam=0.01, solver="normal")
            .fit(training)
            .transform(scored)
        )
    return scored.selectExpr(
        "city",
        "day",
        "actual_temperature",
        "temperature AS previous_temperature",
        "temperature + prediction AS predicted_temperature",
    )


def correct_bias(
    readings: DataFrame, archive: DataFrame, locations: DataFrame, cutoff: date
) -> DataFrame:
    """Subtract each listed city's bias from its plausible temperatures from ``cutoff`` onwards.

    The bias is the city's mean error against the archive before the cutoff, shrunk towards the global mean error.
    A city with no matched pairs falls back to the global mean error.
    """
    stored = readings.filter(is_plausible_temperature("temperature_2m")).selectExpr(
        "city", "date", "day", "temperature_2m AS stored_temperature"
    )
    reference = archive.filter(
        is_plausible_temperature("archive_temperature_2m")
    ).selectExpr("city", "date", "archive_temperature_2m AS archive_temperature")
    errors = (
        stored.filter(col("day") < cutoff)
        .join(reference, ["city", "date"])
        .groupBy("city")
        .agg(
            count("*").alias("pairs"),
            expr("sum(stored_temperature - archive_temperature) AS error"),
        )
    )
    city_errors = checkpoint(
        get_listed_cities(locations).join(errors, "city", "left").fillna(0)
    )
    global_bias = city_errors.agg(
        zeroifnull(try_divide(F.sum("error"), F.sum("pairs")))
    ).scalar()
    bias = (col("error") + global_bias * _PRIOR_PAIRS) / (col("pairs") + _PRIOR_PAIRS)
    holdout = stored.filter(col("day") >= cutoff).join(
        reference, ["city", "date"], "left"
    )
    return salted_join(
        holdout,
        city_errors.select("city", bias.alias("bias")),
        ["city"],
        spread_by="date",
    ).selectExpr(
        "city",
        "date",
        "stored_temperature",
        "archive_temperature",
        "stored_temperature - bias AS corrected_temperature",
    )
