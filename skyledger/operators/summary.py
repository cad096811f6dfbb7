"""Silver-to-gold aggregation: eighteen daily metrics per city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from skyledger.functions.exact import exact_sum, rounded_mean
from skyledger.functions.labels import most_frequent
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.rules import SCALES


def statistics() -> list[Column]:
    """Return the mean, min, max and sum aggregates of the measures. Missing values are ignored."""
    return [
        rounded_mean("temperature_2m").alias("avg_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        rounded_mean("apparent_temperature").alias("avg_apparent_temperature"),
        rounded_mean("relative_humidity_2m").alias("avg_humidity"),
        exact_sum("precipitation").alias("total_precipitation"),
        F.max("precipitation").alias("max_precipitation"),
        rounded_mean("wind_speed_10m").alias("avg_wind_speed"),
        F.max("wind_gusts_10m").alias("max_wind_gusts"),
        rounded_mean("cloud_cover").alias("avg_cloud_cover"),
        F.max("uv_index").alias("max_uv_index"),
        rounded_mean("visibility").alias("avg_visibility"),
    ]


def most_frequent_labels() -> list[Column]:
    """Return aggregates for the most frequent heat, rain and wind labels, breaking ties alphabetically."""
    return [
        most_frequent(f"{name}_category", scale.labels).alias(
            f"dominant_{name}_category"
        )
        for name, scale in SCALES.items()
    ]


def hour_counts() -> list[Column]:
    """Return aggregates that count readings per flag and in total, including duplicates."""
    return [
        count_if("is_extreme_weather").alias("extreme_weather_hours"),
        count_if("feels_hotter").alias("feels_hotter_hours"),
        count("*").alias("hours_of_data"),
    ]


def daily_aggregates() -> list[Column]:
    """Return all gold aggregates. Each is fixed-width, so batch and streaming state is one small row per city-day."""
    return [*statistics(), *most_frequent_labels(), *hour_counts()]


def summarise_days(silver: DataFrame) -> DataFrame:
    """Aggregate to one gold row per city-day, even if incomplete, using one shuffle with partial aggregation."""
    return filter_valid_keys(silver).groupBy("city", "day").agg(*daily_aggregates())
