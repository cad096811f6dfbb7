"""Queries that train models on an export's earlier days and apply them to its later days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import climates, extremes, faults, rain, temperature
from skyledger.operators.verification import archive_readings
from skyledger.sources.export import Export

# Default train/test split date: the first day excluded from training.
CUTOFF = date(2024, 2, 15)


def climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the configured cities into four climates by mean temperature, humidity, precipitation and wind."""
    export = Export(spark, folder)
    return climates.cluster_climates(export.current(), export.locations())


def next_day_temperature_model(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each city's predicted and actual next-day mean temperature."""
    return temperature.predict_next_day(Export(spark, folder).current(), cutoff).dropna(
        subset="actual_temperature"
    )


def rain_ahead_model(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted probability of precipitation three hours after each reading, with the actual outcome."""
    return rain.predict_rain(Export(spark, folder).current(), cutoff).dropna(
        subset="will_rain"
    )


def extreme_flag_imputation(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the extreme weather flag imputed from other measures, with the weather code's flag where available."""
    return extremes.impute_extreme_flag(Export(spark, folder).silver(), cutoff)


def forecast_bias_correction(
    spark: SparkSession, folder: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Return stored temperatures corrected for each city's bias relative to the archive."""
    export = Export(spark, folder)
    archive = archive_readings(export.block_answers())
    return temperature.correct_bias(
        export.current(), archive, export.locations(), cutoff
    )


def faulty_feed_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the (city, day) pairs that pass the quality checks by how anomalous their data is."""
    export = Export(spark, folder)
    return faults.rank_faulty_days(export.silver(), export.locations())
