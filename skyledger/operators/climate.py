"""Per-city climate statistics. Inputs must be cleaned and deduplicated to one row per city and timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    isnotnull,
    lead,
    lit,
    pmod,
)

from skyledger.functions.exact import exact_mean, to_hundredths
from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.times import (
    epoch_hour,
    hour_of_day,
    hour_start,
    is_on_the_hour,
)
from skyledger.operators.keys import salted_join
from skyledger.rules import SCALES

# Compass sectors, clockwise from north.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def _share_within(*group_cols: str) -> Column:
    return (
        col("readings") / F.sum("readings").over(Window.partitionBy(*group_cols))
    ).alias("share")


def category_distribution(readings: DataFrame) -> DataFrame:
    """Compute the label distribution per city and category, and count labels that come from missing values."""
    label_structs = ", ".join(
        f"struct('{name}' AS category, {name}_category AS label, {scale.measure} IS NULL AS missing)"
        for name, scale in SCALES.items()
    )
    return (
        readings.selectExpr("city", f"inline(array({label_structs}))")
        .groupBy("city", "category", "label")
        .agg(count("*").alias("readings"), count_if("missing").alias("from_missing"))
        .select(
            "city",
            "category",
            "label",
            "readings",
            _share_within("city", "category"),
            "from_missing",
        )
    )


def diurnal_profile(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and ``feels_hotter`` share of plausible readings by city and hour of day."""
    return (
        readings.filter(is_plausible_temperature("temperature_2m"))
        .groupBy("city", hour_of_day("date").alias("hour_of_day"))
        .agg(
            count("*").alias("readings"),
            exact_mean("temperature_2m").alias("avg_temperature"),
            exact_mean("relative_humidity_2m").alias("avg_humidity"),
            expr("count_if(feels_hotter) / count(*) AS feels_hotter_share"),
        )
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute each city's wind frequency by compass sector and wind category. Sector lower bounds are inclusive."""
    width = 360 / len(SECTORS)
    sector_index = pmod(
        floor((col("wind_direction_10m") + width / 2) / width), len(SECTORS)
    ).cast("int")
    return (
        readings.filter(
            "wind_speed_10m IS NOT NULL AND wind_direction_10m BETWEEN 0 AND 360"
        )
        .groupBy(
            "city",
            get(lit(list(SECTORS)), sector_index).alias("sector"),
            "wind_category",
        )
        .agg(count("*").alias("readings"))
        .select("*", _share_within("city"))
    )


def find_temperature_anomalies(
    readings: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Find plausible temperatures whose absolute z-score for their city and hour of day exceeds ``z_threshold``.

    Only the few groups whose minimum or maximum is an outlier are joined back to their readings. The comparison
    uses integer hundredths and avoids square roots and division, so it is exact at the threshold.
    """

    def is_outlier(column: str) -> Column:
        return expr(
            f"spread > 0 AND pow(peers * {column} - total, 2) * (peers - 1) > {z_threshold**2} * spread"
        )

    # The join would add a not-null filter on hour to one side only; applying it to both lets them share one scan.
    valid_readings = (
        readings.withColumn("hour", hour_of_day("date"))
        .filter(is_plausible_temperature("temperature_2m") & isnotnull("hour"))
        .select(
            "city",
            "date",
            "hour",
            "temperature_2m",
            to_hundredths("temperature_2m").alias("value"),
        )
    )
    outlier_groups = (
        valid_readings.groupBy("city", "hour")
        .agg(
            count("*").alias("peers"),
            F.sum("value").alias("total"),
            expr(
                "count(*) * (count(*) * sum(value * value) - pow(sum(value), 2)) AS spread"
            ),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .filter(is_outlier("lowest") | is_outlier("highest"))
    )
    return (
        salted_join(valid_readings, outlier_groups, ["city", "hour"], spread_by="date")
        .filter(is_outlier("value"))
        .selectExpr(
            "city",
            "date",
            "temperature_2m",
            "total / peers / 100 AS usual_temperature",
            "(peers * value - total) * sqrt((peers - 1) / spread) AS z_score",
        )
    )


def interpolate_short_gaps(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return linearly interpolated temperatures for gaps of up to ``max_gap_hours`` in each city's hourly series."""
    window = Window.partitionBy("city").orderBy("hour")
    interpolated = expr(
        "round((value + (next_value - value) * step / (gap_hours + 1)) / 100, 4) AS temperature_2m"
    )
    return (
        readings.filter(
            is_on_the_hour("date") & is_plausible_temperature("temperature_2m")
        )
        .select(
            "city",
            epoch_hour("date").alias("hour"),
            to_hundredths("temperature_2m").alias("value"),
        )
        .withColumns(
            {
                "gap_hours": lead("hour").over(window) - col("hour") - 1,
                "next_value": lead("value").over(window),
            }
        )
        .filter(col("gap_hours").between(1, max_gap_hours))
        .withColumn("step", expr("explode(sequence(1, gap_hours))"))
        .select(
            "city",
            hour_start("hour + step").alias("date"),
            interpolated,
            col("gap_hours").cast("int"),
        )
    )
