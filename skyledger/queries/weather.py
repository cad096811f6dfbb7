"""Weather analytics queries: climate statistics, events, and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, events, neighbours, sketches, verification
from skyledger.sources.export import Export


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of each city's readings across the heat, rain and wind categories."""
    return climate.category_distribution(Export(spark, folder).current())


def diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's typical conditions by hour of day."""
    return climate.diurnal_profile(Export(spark, folder).current())


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's wind frequency and speed by direction."""
    return climate.wind_rose(Export(spark, folder).current())


def approx_measure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate temperature, precipitation and wind percentiles to assess the fixed category thresholds per climate."""
    return sketches.measure_percentiles(Export(spark, folder).bronze())


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find temperatures that pass the range check but are outliers for their city and hour."""
    return climate.find_temperature_anomalies(Export(spark, folder).current())


def fill_short_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to three hours."""
    return climate.interpolate_short_gaps(Export(spark, folder).current())


def extreme_weather_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's episodes of extreme weather."""
    return events.find_extreme_episodes(Export(spark, folder).current())


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's dry, wet and extremely hot spells of three days or more."""
    return events.find_weather_spells(Export(spark, folder).gold())


def storm_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Group extreme weather events that are adjacent in space and time into storm systems."""
    export = Export(spark, folder)
    return events.find_storm_systems(export.current(), export.locations())


def nearest_city_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's daily temperatures with its nearest neighbour's to detect misattributed responses."""
    export = Export(spark, folder)
    return neighbours.compare_with_neighbours(export.gold(), export.locations())


def forecast_vs_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of each city's stored readings relative to the archive."""
    export = Export(spark, folder)
    return verification.forecast_errors(
        export.current(), verification.archive_readings(export.block_answers())
    )


def rain_probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the forecast precipitation probability with the observed frequency in the archive."""
    export = Export(spark, folder)
    return verification.rain_calibration(
        export.current(), verification.archive_readings(export.block_answers())
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and size of temperature revisions in each city's redelivered readings."""
    return verification.temperature_revisions(Export(spark, folder).silver())
