"""Forecast verification: compare stored readings (mostly forecasts) with later reports for the same hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct, when

from skyledger.functions.exact import exact_mean, to_hundredths, round2
from skyledger.functions.labels import is_plausible_temperature
from skyledger.operators.answers import deduplicate_by_latest_response, to_readings
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.operators.keys import force_shuffle_join

VERIFIED_MEASURES = ("temperature_2m", "precipitation", "wind_speed_10m")


def archive_readings(responses: DataFrame) -> DataFrame:
    """Return one archive row per city and timestamp, with ``archive_<measure>`` rounded to two decimal places."""
    readings = force_shuffle_join(
        deduplicate_by_latest_response(
            to_readings(responses.filter("endpoint = 'archive'"))
        )
    )
    return readings.select(
        "city",
        "date",
        *(round2(name).alias(f"archive_{name}") for name in VERIFIED_MEASURES),
    )


def forecast_errors(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the mean error, MAE and RMSE of stored readings against the archive, per city and measure."""
    errors = {
        name: to_hundredths(name) - to_hundredths(f"archive_{name}")
        for name in VERIFIED_MEASURES
    }
    both_plausible = is_plausible_temperature(
        "temperature_2m"
    ) & is_plausible_temperature("archive_temperature_2m")
    errors["temperature_2m"] = when(both_plausible, errors["temperature_2m"])
    return (
        readings.join(archive, ["city", "date"])
        .withColumns(errors)
        .unpivot("city", list(errors), "measure", "error")
        .filter("error IS NOT NULL")
        .groupBy("city", "measure")
        .agg(
            count("*").alias("pairs"),
            expr("avg(error) / 100 AS mean_error"),
            expr("avg(abs(error)) / 100 AS mean_abs_error"),
            expr("sqrt(avg(error * error)) / 100 AS rms_error"),
        )
    )


def rain_calibration(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the archive's precipitation frequency for each 10-point bucket of forecast probability."""
    return (
        readings.filter("precipitation_probability BETWEEN 0 AND 100")
        .join(archive.filter("archive_precipitation IS NOT NULL"), ["city", "date"])
        .groupBy(
            expr("int(least(floor(precipitation_probability / 10) * 10, 90)) AS band")
        )
        .agg(
            count("*").alias("pairs"),
            exact_mean("precipitation_probability").alias("mean_probability"),
            expr("100 * count_if(archive_precipitation > 0) / count(*) AS wet_percent"),
        )
    )


def temperature_revisions(silver: DataFrame) -> DataFrame:
    """Count redelivered and revised readings per city, and measure the size of the revisions.

    A revision is the difference between the last and first plausible temperatures ingested for a timestamp.
    """
    ingest_order = struct("ingested_at", "id")
    temperature = to_hundredths("temperature_2m")
    return (
        filter_valid_keys(silver)
        .filter(is_plausible_temperature("temperature_2m"))
        .groupBy("city", "date")
        .agg(
            count("*").alias("deliveries"),
            F.abs(
                max_by(temperature, ingest_order) - min_by(temperature, ingest_order)
            ).alias("revision"),
        )
        .groupBy("city")
        .agg(
            count("*").alias("readings"),
            expr("count_if(deliveries > 1) AS redelivered"),
            expr("count_if(revision > 0) AS revised"),
            expr("avg(nullif(revision, 0)) / 100 AS mean_abs_revision"),
            expr("max(revision) / 100 AS max_abs_revision"),
        )
    )
