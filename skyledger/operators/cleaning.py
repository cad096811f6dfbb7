"""Bronze-to-silver transformations. Cleaning is row-wise, so the same code runs in batch and streaming jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, desc, lit

from skyledger import schemas
from skyledger.functions.exact import round2
from skyledger.functions.labels import (
    feels_hotter,
    is_extreme,
    categorize,
    truncate_weather_code,
)
from skyledger.functions.times import local_day
from skyledger.operators.keys import first_per_key
from skyledger.operators.repeats import split_duplicate_candidates
from skyledger.rules import MEASURES, SCALES


def with_ingest_day(df: DataFrame) -> DataFrame:
    """Add ``ingest_day``, the bronze partition column and the grouping key for quality checks."""
    return df.withColumn("ingest_day", local_day("ingested_at"))


def clean(
    bronze: DataFrame,
    now: datetime | None = None,
    *,
    strict: bool = False,
    label_missing: bool = True,
) -> DataFrame:
    """Convert each bronze row to a silver row: round measures, truncate the weather code, add labels and flags.

    Measures are rounded to two decimal places before the labels and flags are derived.

    Args:
        now: the value of ``transformed_at``; defaults to Spark's current timestamp for the query or micro-batch.
        strict: fail on a reading without a weather code instead of keeping it.
        label_missing: assign a missing measure the highest category of its scale instead of null.
    """
    normalized_cols = {measure: round2(measure) for measure in MEASURES}
    normalized_cols["weather_code"] = truncate_weather_code("weather_code", strict)
    derived_cols = {
        "transformed_at": current_timestamp() if now is None else lit(now),
        "feels_hotter": feels_hotter("apparent_temperature", "temperature_2m"),
        **{
            f"{name}_category": categorize(scale, label_missing)
            for name, scale in SCALES.items()
        },
        "is_extreme_weather": is_extreme("weather_code"),
        "day": local_day("date"),
    }
    return (
        bronze.withColumns(normalized_cols)
        .withColumns(derived_cols)
        .selectExpr(*schemas.SILVER)
    )


def filter_valid_keys(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``city`` and ``date``."""
    return readings.filter("city IS NOT NULL AND date IS NOT NULL")


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently ingested row per city and timestamp, breaking ties by highest id."""
    unique, deduplicated = split_latest_readings(readings)
    return unique.unionByName(deduplicated)


def split_latest_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``get_latest_readings`` in two parts: unique rows (not shuffled) and deduplicated rows (shuffled)."""
    unique, duplicate_candidates = split_duplicate_candidates(
        filter_valid_keys(readings)
    )
    return unique, first_per_key(
        duplicate_candidates, ["city", "date"], desc("ingested_at"), desc("id")
    )
