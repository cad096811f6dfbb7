"""Individual daily pipeline steps, for inspecting one rule at a time. Spark prunes the unused columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from skyledger.functions.calendar import Day
from skyledger.operators import progress, summary
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.operators.days import collect_days
from skyledger.rules import MEASURES
from skyledger.sources.export import Export


def cast_weather_code(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's weather code cast to an integer."""
    return Export(spark, folder).silver().select("id", "weather_code")


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's twelve measures other than the weather code, rounded to two decimal places."""
    return Export(spark, folder).silver().select("id", *MEASURES).drop("weather_code")


def feels_hotter(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings whose apparent temperature exceeds the measured one by more than two degrees."""
    return (
        Export(spark, folder)
        .silver()
        .select("id", "temperature_2m", "apparent_temperature", "feels_hotter")
    )


def heat_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's temperature and heat category."""
    return (
        Export(spark, folder).silver().select("id", "temperature_2m", "heat_category")
    )


def rain_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's precipitation and rain category."""
    return Export(spark, folder).silver().select("id", "precipitation", "rain_category")


def wind_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's wind speed and wind category."""
    return (
        Export(spark, folder).silver().select("id", "wind_speed_10m", "wind_category")
    )


def extreme_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Flag readings whose weather code indicates extreme weather."""
    return (
        Export(spark, folder)
        .silver()
        .select("id", "weather_code", "is_extreme_weather")
    )


def local_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's event day and ingest day in the warehouse time zone."""
    return (
        Export(spark, folder)
        .silver()
        .select("id", "date", "day", "ingested_at", "ingest_day")
    )


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw readings from the latest batch."""
    return progress.latest_batch(Export(spark, folder).read("weather_raw"))


def batch_for_day(
    spark: SparkSession, folder: str, *, day: date | None = None
) -> DataFrame:
    """Return the raw readings ingested at any time on ``day``, which defaults to the latest ingest day."""
    bronze = Export(spark, folder).bronze()
    return progress.batch_for_day(bronze, day or _last_ingest_day(bronze))


def rows_loaded_on_day(
    spark: SparkSession, folder: str, *, day: date | None = None
) -> DataFrame:
    """Count the raw readings ingested on ``day``, which defaults to the latest ingest day."""
    bronze = Export(spark, folder).bronze()
    loaded_rows = progress.filter_by_day(
        bronze, "ingested_at", day or _last_ingest_day(bronze)
    )
    return loaded_rows.agg(count("*").alias("row_count"))


def pending_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the silver rows that the gold stage would aggregate next."""
    export = Export(spark, folder)
    silver = export.silver().drop("transformed_at")
    pending_days = progress.anti_join_on_day(
        progress.get_publishable_days(silver, export.locations()),
        export.read("gold_keys"),
    )
    return progress.semi_join_on_day(silver, pending_days)


def new_gold_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summaries of all days missing from gold, regardless of the publication threshold."""
    export = Export(spark, folder)
    return progress.anti_join_on_day(export.gold(), export.read("gold_keys"))


def daily_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the twelve mean, min, max and sum aggregates per city and day."""
    return _aggregate_by_city_day(Export(spark, folder), summary.statistics())


def dominant_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent heat, rain and wind category per city and day."""
    return _aggregate_by_city_day(Export(spark, folder), summary.most_frequent_labels())


def daily_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings per city and day, in total and for each flag."""
    return _aggregate_by_city_day(Export(spark, folder), summary.hour_counts())


def _aggregate_by_city_day(export: Export, aggregates: list[Column]) -> DataFrame:
    return filter_valid_keys(export.silver()).groupBy("city", "day").agg(*aggregates)


def _last_ingest_day(bronze: DataFrame) -> Day:
    """Return the latest ingest day, or ``date.max`` as an arbitrary placeholder if the table is empty."""
    return max(collect_days(bronze, "ingest_day"), default=date.max)
