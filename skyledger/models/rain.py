"""Short-term precipitation probability model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    unix_micros,
)

from skyledger.functions.times import HOUR_S, HOUR_US, epoch_hour, local_day
from skyledger.models.features import with_features
from skyledger.session import checkpoint

# Base feature expressions, each scaled to roughly unit range.
SIGNALS = {
    "wet": "int(precipitation > 0)",
    "amount": "ln(1 + least(greatest(precipitation, 0), 100))",
    "chance": "if(precipitation_probability BETWEEN 0 AND 100, precipitation_probability / 100, NULL)",
    "cloud": "if(cloud_cover BETWEEN 0 AND 100, cloud_cover / 100, NULL)",
    "humidity": "if(relative_humidity_2m BETWEEN 0 AND 100, relative_humidity_2m / 100, NULL)",
}


def build_rain_examples(readings: DataFrame, hours_ahead: int) -> DataFrame:
    """Build the base features, trend features and ``will_rain`` label for each reading.

    The label is null unless there is a reading exactly ``hours_ahead`` later. Readings a whole number of hours
    apart share the same offset within the hour. Partitioning the window by that offset limits each partition to
    one row per hour, regardless of how often a city is polled.
    """
    hourly_window = Window.partitionBy("city", "offset_us").orderBy("hour")
    lookback_window = hourly_window.rangeBetween(-2, -1)
    trends = {
        f"{name}_trend": col(name) - avg(name).over(lookback_window) for name in SIGNALS
    }
    return (
        readings.filter("precipitation IS NOT NULL")
        .select(
            "city",
            "date",
            "day",
            epoch_hour("date").alias("hour"),
            pmod(unix_micros("date"), HOUR_US).alias("offset_us"),
            *(expr(expression).alias(name) for name, expression in SIGNALS.items()),
        )
        .withColumns(
            {
                **trends,
                "will_rain": first("wet").over(
                    hourly_window.rangeBetween(hours_ahead, hours_ahead)
                )
                > 0,
            }
        )
    )


def predict_rain(readings: DataFrame, cutoff: date, hours_ahead: int = 3) -> DataFrame:
    """Predict the probability of precipitation ``hours_ahead`` after each reading from ``cutoff`` onwards.

    Trains a logistic regression on examples whose label was known before the cutoff. If the training set has
    only one class, that class is predicted for every row.
    """
    features = [
        *SIGNALS,
        *(f"{name}_trend" for name in SIGNALS),
        "int(chance IS NULL)",
        "if(chance IS NULL, cloud, 0)",
    ]
    examples = with_features(
        checkpoint(build_rain_examples(readings, hours_ahead)), features
    )
    label_day = local_day(f"timestamp_seconds((hour + {hours_ahead}) * {HOUR_S})")
    is_training_row = isnotnull("will_rain") & (label_day < cutoff)
    training = examples.filter(is_training_row).withColumn(
        "label", col("will_rain").cast("double")
    )
    scored = examples.filter(col("day") >= cutoff)
    classes = [
        label
        for label in (0.0, 1.0)
        if not training.filter(col("label") == label).isEmpty()
    ]
    if len(classes) == 2:
        model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(training)
        scored = model.transform(scored).withColumn(
            "rain_probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = scored.withColumn(
            "rain_probability", lit(classes[0] if classes else 0.5)
        )
    return scored.select("city", "date", "will_rain", "rain_probability")
