"""Data completeness for tracked cities: missing batches, incomplete days and hourly gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    explode,
    expr,
    lead,
)

from skyledger.functions.times import day_literal, epoch_hour, hour_start, local_day
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.operators.days import day_array, cross_join_days
from skyledger.operators.locations import get_listed_cities
from skyledger.operators.recovery import endpoint_for


def find_missing_cities(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Find listed cities missing from each daily batch, with the most recent earlier day they were ingested."""
    days_by_city = (
        bronze.select("city", "ingest_day")
        .distinct()
        .groupBy("city")
        .agg(collect_list("ingest_day").alias("seen"))
    )
    return (
        get_listed_cities(locations)
        .join(days_by_city, "city", "left")
        .withColumn(
            "absent",
            array_except(
                day_array(bronze, "ingest_day"), expr("coalesce(seen, array())")
            ),
        )
        .withColumn("ingest_day", explode("absent"))
        .selectExpr(
            "ingest_day",
            "city",
            "array_max(filter(seen, day -> day < ingest_day)) AS last_seen_day",
        )
    )


def build_hour_bitmasks(bronze: DataFrame) -> DataFrame:
    """Build an ``hours`` bitmask per city and UTC day, with a bit set for each hour that has a reading."""
    return (
        filter_valid_keys(bronze)
        .withColumn("hour", epoch_hour("date"))
        .groupBy("city", local_day("date", offset_hours=0).alias("target_day"))
        .agg(expr("bit_or(shiftleft(1, int(pmod(hour, 24)))) AS hours"))
    )


def build_refetch_list(
    bronze: DataFrame, locations: DataFrame, days: DataFrame, today: date
) -> DataFrame:
    """Return each listed city and UTC day in ``days`` with fewer than 24 hours, and the endpoint to refetch from."""
    return (
        cross_join_days(
            get_listed_cities(locations),
            days.selectExpr("day AS target_day"),
            "target_day",
        )
        .join(build_hour_bitmasks(bronze), ["city", "target_day"], "left")
        .selectExpr(
            "city",
            "target_day",
            "bigint(bit_count(coalesce(hours, 0))) AS hours_present",
        )
        .filter("hours_present < 24")
        .withColumn("endpoint", endpoint_for("target_day", day_literal(today)))
    )


def find_hourly_gaps(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Find each listed city's maximal runs of missing hours within the time range of the whole table.

    A city's hours are first collapsed into contiguous intervals, usually one per day. A zero-length sentinel
    interval at each end of the range lets leading and trailing gaps be detected like any other.
    """
    starts = "filter(sequence(0, 24), hour -> getbit(hours & ~shiftleft(hours, 1), hour) = 1)"
    ends = "filter(sequence(0, 24), hour -> getbit(shiftleft(hours, 1) & ~hours, hour) = 1)"
    cities = get_listed_cities(locations)
    intervals = (
        build_hour_bitmasks(bronze)
        .join(cities, "city", "left_semi")
        .selectExpr(
            "city",
            "unix_date(target_day) * 24L AS midnight",
            f"{starts} AS opens",
            f"{ends} AS closes",
        )
        .selectExpr("city", "midnight", "inline(arrays_zip(opens, closes))")
        .selectExpr("city", "midnight + opens AS opens", "midnight + closes AS closes")
    )
    bounds = bronze.agg(
        array_compact(array(epoch_hour("min(date)"), epoch_hour("max(date)") + 1))
    ).scalar()
    sentinels = (
        cities.withColumn("span", bounds)
        .selectExpr("city", "explode(span) AS opens")
        .withColumn("closes", col("opens"))
    )
    return (
        intervals.unionByName(sentinels)
        .withColumn(
            "reopens",
            lead("opens").over(Window.partitionBy("city").orderBy("opens", "closes")),
        )
        .filter("reopens > closes")
        .select(
            "city",
            hour_start("closes").alias("gap_start"),
            hour_start("reopens").alias("gap_end"),
            expr("reopens - closes AS missing_hours"),
        )
    )
