"""Gold-layer reports: datasets for the dashboard's visuals, and summaries derived from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    inline,
    pmod,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from skyledger.functions.exact import exact_mean, exact_sum, to_hundredths
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.operators.keys import salt

# Maps each ranking to its gold column and sort direction: 1 for descending, -1 for ascending.
RANKINGS = {
    "hottest": ("max_temperature", 1),
    "coldest": ("min_temperature", -1),
    "wettest": ("total_precipitation", 1),
    "windiest": ("max_wind_gusts", 1),
}

# Number of salt buckets used to spread a popular city's selections across tasks.
_SELECTION_SALT_BUCKETS = 256


def _card_aggregates() -> list[Column]:
    """Build the aggregate expressions for the dashboard's three KPI cards."""
    return [
        F.max("max_temperature").alias("peak_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_uv_index").alias("max_uv_index"),
    ]


def headline_metrics(silver: DataFrame) -> DataFrame:
    """Compute the three KPIs over all cities and days, always as one row. Silver has the same extremes as gold."""
    kpi_inputs = (
        "temperature_2m AS max_temperature",
        "temperature_2m AS min_temperature",
        "uv_index AS max_uv_index",
    )
    return filter_valid_keys(silver).selectExpr(*kpi_inputs).agg(*_card_aggregates())


def city_cards(gold: DataFrame) -> DataFrame:
    """Compute the three KPIs per city, with the date range and number of days they cover."""
    return gold.groupBy("city").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("day_count"),
        *_card_aggregates(),
    )


def temperature_trend(gold: DataFrame) -> DataFrame:
    """Return each city's daily temperatures and the change in the mean since the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("city").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    mean_hundredths = to_hundredths("avg_temperature")
    change = (mean_hundredths - first(mean_hundredths).over(previous_day_window)) / 100
    return gold.select(
        "city",
        "day",
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        change.alias("temperature_change"),
    )


def rolling_week(gold: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation per city over a rolling seven-calendar-day window ending on each day."""
    week_window = Window.partitionBy("city").orderBy("day_number").rangeBetween(-6, 0)
    return gold.withColumn("day_number", unix_date("day")).select(
        "city",
        "day",
        count("*").over(week_window).alias("days_present"),
        (avg(to_hundredths("avg_temperature")).over(week_window) / 100).alias(
            "avg_temperature_7d"
        ),
        F.max("max_temperature").over(week_window).alias("max_temperature_7d"),
        (F.sum(to_hundredths("total_precipitation")).over(week_window) / 100).alias(
            "total_precipitation_7d"
        ),
    )


def monthly_summary(gold: DataFrame) -> DataFrame:
    """Aggregate gold by city and month. City subtotals, month subtotals and the grand total have null keys."""
    return (
        gold.withColumn("month_start", trunc("day", "month"))
        .cube("city", "month_start")
        .agg(
            count("*").alias("city_days"),
            expr("count_if(total_precipitation > 0) AS wet_days"),
            exact_mean("avg_temperature").alias("avg_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            exact_sum("total_precipitation").alias("total_precipitation"),
            F.sum("extreme_weather_hours").alias("extreme_weather_hours"),
        )
    )


def precipitation_comparison(gold: DataFrame) -> DataFrame:
    """Return each city's daily precipitation with that day's mean over all cities and the city's rank.

    Ranking a day's cities directly would sort them all in one task. Ranks are derived from a histogram instead, which
    has a few rows per distinct two-decimal total regardless of the number of cities. Dry cities skew the data towards
    a total of 0, so the histogram is salted by city to spread them across tasks when it is joined back.
    """
    totals = gold.filter("day IS NOT NULL").select(
        "day", "city", "total_precipitation", salt("city").alias("salt")
    )
    join_keys = ["day", "total_precipitation", "salt"]
    day_window = Window.partitionBy("day")
    city_count = F.sum("count").over(day_window)
    cumulative_count = F.sum("count").over(day_window.orderBy("total_precipitation"))
    mean = (
        F.sum(to_hundredths("total_precipitation") * col("count")).over(day_window)
        / city_count
        / 100
    )
    metric_cols = mean.alias("all_city_mean"), (
        city_count - cumulative_count + 1
    ).alias("wet_rank")
    ranks = totals.groupBy(*join_keys).count().select(*join_keys, *metric_cols)
    return totals.join(ranks, join_keys, "left").select(
        "day", "city", "total_precipitation", "all_city_mean", "wet_rank"
    )


def pivot_precipitation_by_city(
    gold: DataFrame, cities: Mapping[str, str]
) -> DataFrame:
    """Pivot daily precipitation to one column per selected city, plus the mean of all other cities.

    ``cities`` maps output column names to city names.
    """
    pivot_cols = [
        F.max(when(col("city") == city, col("total_precipitation"))).alias(column)
        for column, city in cities.items()
    ]
    return (
        gold.withColumn(
            "other",
            when(~col("city").isin(list(cities.values())), col("total_precipitation")),
        )
        .groupBy("day")
        .agg(*pivot_cols, exact_mean("other").alias("others_mean"))
    )


def top_cities(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities per day for each of the ``RANKINGS``. Ties break by name.

    Spark applies the limit in every task before the shuffle, so no single task receives all of a day's cities.
    """
    metric_structs = ", ".join(
        f"struct('{metric}' AS metric, {column} AS metric_value, {column} * {direction} AS score)"
        for metric, (column, direction) in RANKINGS.items()
    )
    rank_window = Window.partitionBy("day", "metric").orderBy(desc("score"), "city")
    return (
        gold.selectExpr("day", "city", f"inline(array({metric_structs}))")
        .filter("metric_value IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "metric", "place", "city", "metric_value")
    )


def summarise_city_selections(gold: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the dashboard metrics for each saved city selection: daily means, and the KPIs over all its days.

    A city that is in most selections skews the join, as each match yields one row per day. Selections are therefore
    salted, and each city's daily rows are collected into one array and replicated only to the salt values in use.
    """
    salted_selections = (
        selections.select("selection_id", "city")
        .distinct()
        .withColumn("salt", pmod(xxhash64("selection_id"), _SELECTION_SALT_BUCKETS))
    )
    daily_cols = [
        "day",
        "avg_temperature",
        "total_precipitation",
        "max_temperature",
        "min_temperature",
        "max_uv_index",
    ]
    city_series = gold.groupBy("city").agg(
        collect_list(struct(*daily_cols)).alias("days")
    )
    salted_series = city_series.join(
        salted_selections.select("city", "salt").distinct(), "city"
    )
    selection_window = Window.partitionBy("selection_id")
    return (
        salted_selections.join(salted_series, ["city", "salt"])
        .select("selection_id", inline("days"))
        .groupBy("selection_id", "day")
        .agg(
            count("*").alias("city_count"),
            exact_mean("avg_temperature").alias("avg_temperature"),
            exact_mean("total_precipitation").alias("avg_precipitation"),
            *_card_aggregates(),
        )
        .withColumns(
            {
                "peak_temperature": F.max("peak_temperature").over(selection_window),
                "min_temperature": F.min("min_temperature").over(selection_window),
                "max_uv_index": F.max("max_uv_index").over(selection_window),
            }
        )
    )
