"""Diagnostics that identify the rows, readings, measures and city names behind a failed quality check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, inline, lit

from skyledger.functions.exact import nan_to_null
from skyledger.functions.names import normalize_name
from skyledger.operators.keys import flag_unmatched, force_shuffle_join
from skyledger.operators.quality import is_missing, is_out_of_range
from skyledger.operators.repeats import split_duplicate_candidates
from skyledger.rules import MEASURES, REQUIRED_COLUMNS

FAULT_FLAGS = ("has_null", "out_of_range", "is_surplus")

# Impossible values and combinations that the five quality checks do not catch.
CONTRADICTION_RULES = {
    "negative_precipitation": "precipitation < 0",
    "rain_above_precipitation": "rain > precipitation",
    "gusts_below_wind": "wind_gusts_10m < wind_speed_10m",
    "direction_off_compass": "wind_direction_10m NOT BETWEEN 0 AND 360",
    "humidity_not_a_percentage": "relative_humidity_2m NOT BETWEEN 0 AND 100",
    "cloud_cover_not_a_percentage": "cloud_cover NOT BETWEEN 0 AND 100",
    "code_off_scale": "weather_code NOT BETWEEN 0 AND 99",
}


def find_duplicate_readings(bronze: DataFrame) -> DataFrame:
    """Find duplicated city and timestamp keys, with their batch counts and ingestion and temperature ranges."""
    per_batch = (
        bronze.withColumn("temperature", nan_to_null("temperature_2m"))
        .groupBy("city", "date", "ingested_at")
        .agg(
            count("*").alias("copies"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
    )
    return (
        per_batch.groupBy("city", "date")
        .agg(
            expr("sum(copies) - 1 AS surplus_rows"),
            count("*").alias("batches"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min("low").alias("min_temperature"),
            F.max("high").alias("max_temperature"),
        )
        .filter("surplus_rows > 0")
    )


def flag_faults(bronze: DataFrame) -> DataFrame:
    """Add the ``FAULT_FLAGS`` columns, marking rows that would fail the null, range or duplicate check.

    Among duplicates in a daily batch, all but the row with the lowest id are flagged ``is_surplus``. Including
    the id in the join key avoids skew even if a single reading makes up a third of the table.
    Only duplicate candidates are joined and then rebalanced by day; the other rows are not shuffled.
    """
    keys = ["ingest_day", "city", "date"]
    unique, duplicate_candidates = split_duplicate_candidates(bronze, "ingest_day")
    min_ids = force_shuffle_join(
        duplicate_candidates.groupBy(*keys).agg(F.min("id").alias("id"))
    )
    flagged = flag_unmatched(
        duplicate_candidates, min_ids, [*keys, "id"], "is_surplus"
    ).hint("rebalance", "ingest_day")
    flag_cols = {
        "has_null": greatest(*map(is_missing, REQUIRED_COLUMNS)),
        "out_of_range": is_out_of_range(),
    }
    return (
        unique.withColumn("is_surplus", lit(False))
        .unionByName(flagged)
        .withColumns(flag_cols)
    )


def profile_measures(bronze: DataFrame) -> DataFrame:
    """Compute the missing value count, minimum, maximum and mean of every measure in each daily batch.

    Measures are aggregated before they are unpivoted, which avoids multiplying the bronze row count by 13.
    """
    profile_structs = ", ".join(
        f"struct('{measure}' AS measure, count(*) AS row_count, count(*) - count({measure}) AS missing_values, "
        f"min({measure}) AS min_value, max({measure}) AS max_value, avg({measure}) AS mean_value)"
        for measure in MEASURES
    )
    return (
        bronze.withColumns({measure: nan_to_null(measure) for measure in MEASURES})
        .groupBy("ingest_day")
        .agg(expr(f"array({profile_structs}) AS profiles"))
        .select("ingest_day", inline("profiles"))
    )


def count_contradictions(silver: DataFrame) -> DataFrame:
    """Count rows with non-null inputs and violations per ingest day and rule in ``CONTRADICTION_RULES``."""
    rule_structs = ", ".join(
        f"struct('{rule}' AS rule, count({condition}) AS rows_judged, count_if({condition}) AS violations)"
        for rule, condition in CONTRADICTION_RULES.items()
    )
    per_day = silver.groupBy("ingest_day").agg(
        expr(f"array({rule_structs}) AS findings")
    )
    return per_day.select("ingest_day", inline("findings"))


def find_unlisted_names(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Find bronze city names missing from ``locations``, with the listed city matched by normalized name, if any."""
    unlisted = (
        bronze.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            count("*").alias("row_count"),
            F.min("ingest_day").alias("first_ingest_day"),
            F.max("ingest_day").alias("last_ingest_day"),
        )
        .join(locations, "city", "left_anti")
    )
    name_lookup = (
        locations.withColumn("folded", normalize_name("city"))
        .groupBy("folded")
        .agg(F.min("city").alias("likely_city"))
    )
    return (
        unlisted.withColumn("folded", normalize_name("city"))
        .join(name_lookup, "folded", "left")
        .drop("folded")
    )
