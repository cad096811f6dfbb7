"""Weather event detection: hourly episodes, multi-day spells and storm systems that span cities."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
)

from skyledger.functions.exact import exact_sum
from skyledger.functions.times import HOUR_US, epoch_hour, hour_start
from skyledger.operators.components import connected_components
from skyledger.operators.locations import get_city_coordinates
from skyledger.rules import SCALES
from skyledger.session import checkpoint

# Storms are tracked on a grid whose cells span one hour and this many degrees of latitude and longitude.
CELL_DEGREES = 2
_LONGITUDE_CELLS = 360 // CELL_DEGREES


def aggregate_extreme_hours(readings: DataFrame) -> DataFrame:
    """Aggregate extreme weather readings by city and clock hour."""
    return (
        readings.filter("is_extreme_weather")
        .groupBy("city", epoch_hour("date").alias("hour"))
        .agg(
            F.min("date").alias("started_at"),
            F.max("date").alias("ended_at"),
            count("*").alias("readings"),
            exact_sum("precipitation").alias("total_precipitation"),
            F.max("wind_gusts_10m").alias("max_wind_gusts"),
        )
    )


def find_extreme_episodes(readings: DataFrame) -> DataFrame:
    """Sessionize each city's extreme readings into episodes with gaps of at most one hour.

    Readings in the same clock hour always share an episode, so only the hourly aggregates need to be sorted.
    """
    window = Window.partitionBy("city").orderBy("hour")
    gap_us = unix_micros("started_at") - unix_micros(lag("ended_at").over(window))
    return (
        aggregate_extreme_hours(readings)
        .withColumn("after_pause", gap_us > HOUR_US)
        .withColumn("episode", count_if("after_pause").over(window))
        .groupBy("city", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            exact_sum("total_precipitation").alias("total_precipitation"),
            F.max("max_wind_gusts").alias("max_wind_gusts"),
        )
        .drop("episode")
    )


def find_weather_spells(gold: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each city's runs of at least ``min_days`` consecutive dry, wet or extremely hot days."""
    heat_threshold, _ = SCALES["heat"].bands[-1]
    conditions = {
        "dry": "max_precipitation <= 0",
        "wet": "max_precipitation > 0",
        "hot": f"max_temperature >= {heat_threshold}",
    }
    day_kinds = array_compact(
        array(*(when(expr(condition), kind) for kind, condition in conditions.items()))
    )
    # Gaps and islands: epoch day minus row number is constant across consecutive days.
    spell_id = unix_date("day") - row_number().over(
        Window.partitionBy("city", "kind").orderBy("day")
    )
    return (
        gold.select("city", "day", explode(day_kinds).alias("kind"))
        .withColumn("spell", spell_id)
        .groupBy("city", "kind", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("day_count"),
        )
        .filter(col("day_count") >= min_days)
        .drop("spell")
    )


def find_storm_systems(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Cluster extreme weather in grid cells adjacent in latitude, longitude and time into one row per system.

    A system is identified by its minimum cell, ordered by hour, then latitude, then longitude.
    """
    city_cells = get_city_coordinates(locations).selectExpr(
        "city",
        f"int(floor(latitude / {CELL_DEGREES})) AS lat_cell",
        f"int(pmod(floor(longitude / {CELL_DEGREES}), {_LONGITUDE_CELLS})) AS lon_cell",
    )
    observations = checkpoint(
        aggregate_extreme_hours(readings)
        .join(city_cells, "city")
        .select(
            "city",
            "hour",
            "lat_cell",
            "lon_cell",
            "readings",
            "max_wind_gusts",
            _cell_id().alias("node"),
        )
    )
    components = connected_components(_build_adjacency_edges(observations))
    return (
        observations.join(components, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            F.min(
                struct(hour_start("hour").alias("started_at"), "lat_cell", "lon_cell")
            ).alias("origin"),
            F.max(hour_start("hour")).alias("ended_at"),
            count_distinct("node").alias("cell_count"),
            count_distinct("city").alias("city_count"),
            F.sum("readings").alias("readings"),
            F.max("max_wind_gusts").alias("max_wind_gusts"),
        )
        .select(
            "origin.*",
            "ended_at",
            "cell_count",
            "city_count",
            "readings",
            "max_wind_gusts",
        )
    )


def _cell_id(hour_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0) -> Column:
    """Return the id of the grid cell at the given offset from the row's cell. Ids increase with the hour."""
    band_index = (
        f"(hour + {hour_offset}) * {_LONGITUDE_CELLS} + lat_cell + {lat_offset}"
    )
    return expr(
        f"({band_index}) * {_LONGITUDE_CELLS} + pmod(lon_cell + {lon_offset}, {_LONGITUDE_CELLS})"
    )


def _build_adjacency_edges(observations: DataFrame) -> DataFrame:
    """Build one edge per pair of adjacent occupied cells. By symmetry, each cell checks 13 of its 26 neighbours."""
    cells = observations.select("node", "hour", "lat_cell", "lon_cell").distinct()
    dst_ids = [
        _cell_id(*offset)
        for offset in product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    candidates = cells.withColumn("dst", explode(array(*dst_ids))).selectExpr(
        "hour AS step", "node AS src", "dst"
    )
    return candidates.join(cells.selectExpr("node AS dst"), "dst", "left_semi")
