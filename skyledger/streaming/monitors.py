"""Streaming weather monitors: latest conditions, extreme weather alerts and six-hour rainfall totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, pmod, window
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.calendar import add_days
from skyledger.functions.exact import exact_sum
from skyledger.functions.times import is_in_days, epoch_hour, hour_start, local_day
from skyledger.operators.cleaning import clean, filter_valid_keys, with_ingest_day
from skyledger.operators.keys import first_per_key
from skyledger.operators.locations import get_city_coordinates
from skyledger.plans.merge import upsert_current
from skyledger.rules import SCALES
from skyledger.session import cached
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import for_each_arrival

_READING_KEY = ("city", "date", "ingested_at", "id")
_CONDITION_COLUMNS = (
    *(scale.measure for scale in SCALES.values()),
    "weather_code",
    *(f"{name}_category" for name in SCALES),
    "feels_hotter",
    "is_extreme_weather",
)
# Number of hash buckets for cities. A micro-batch rewrites only the buckets that contain its cities.
_CITY_BUCKETS = 32

LATEST_CONDITIONS = TableSpec(
    "gold",
    "latest_conditions",
    {
        **schemas.select_fields(schemas.SILVER, *_READING_KEY, *_CONDITION_COLUMNS),
        "bucket": "INT",
    },
    ("bucket",),
)
EXTREME_ALERTS = TableSpec(
    "gold",
    "extreme_alerts",
    {
        "city": "STRING",
        "alert_hour": "TIMESTAMP",
        "weather_code": "INT",
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "day": "DATE",
    },
    ("day",),
)
CURRENT_PRECIPITATION = TableSpec(
    "silver",
    "current_precipitation",
    schemas.select_fields(schemas.SILVER, *_READING_KEY, "precipitation", "day"),
    ("day",),
)
RAIN_WINDOWS = TableSpec(
    "gold",
    "rain_windows",
    {
        "city": "STRING",
        "window_start": "TIMESTAMP",
        "total_precipitation": "DOUBLE",
        "readings": "BIGINT",
        "heavy_readings": "BIGINT",
        "day": "DATE",
    },
    ("day",),
)


def start_latest_conditions(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each city's latest reading into ``LATEST_CONDITIONS``. Late-arriving older readings are ignored."""
    table = warehouse.table(LATEST_CONDITIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.finish_rewrite()
        buckets = [
            bucket for (bucket,) in batch_df.select("bucket").distinct().collect()
        ]
        candidates = batch_df.unionByName(
            table.read().filter(col("bucket").isin(buckets))
        )
        table.rewrite(
            first_per_key(
                candidates, ["city"], *map(desc, ["date", "ingested_at", "id"])
            )
        )

    readings = _clean_readings(raw_df).withColumn(
        "bucket", pmod(F.hash("city"), lit(_CITY_BUCKETS))
    )
    return for_each_arrival(
        readings.select(*table.spec.schema),
        warehouse,
        table.spec.name,
        process_batch,
        interval,
    )


def start_extreme_alerts(
    raw_df: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append extreme weather alerts to ``EXTREME_ALERTS``, deduplicated by city, hour and weather code."""
    table = warehouse.table(EXTREME_ALERTS)
    key_columns = ["city", "alert_hour", "weather_code"]
    extreme_events = (
        _clean_readings(raw_df)
        .filter("is_extreme_weather")
        .withColumn("hour", epoch_hour("date"))
        .withColumn("alert_hour", hour_start("hour"))
        .select(*key_columns, "day")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.distinct().join(get_city_coordinates(locations), "city", "left")
        ) as alerts:
            table.append_new(alerts, key_columns)

    return for_each_arrival(
        extreme_events, warehouse, table.spec.name, process_batch, interval
    )


def start_rain_windows(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each city's six-hour rainfall in ``RAIN_WINDOWS``. A revised reading can update or delete a window."""
    readings_table = warehouse.table(CURRENT_PRECIPITATION)
    windows_table = warehouse.table(RAIN_WINDOWS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_days = set(upsert_current(readings_table, batch_df))
        # Windows are partitioned by start day and may extend into the next day.
        start_days = changed_days | {add_days(day, -1) for day in changed_days}
        input_days = start_days | {add_days(day, 1) for day in changed_days}
        windows_table.replace_days(
            rain_windows(readings_table.read(input_days)).filter(
                is_in_days("day", start_days)
            ),
            start_days,
        )

    precipitation = _clean_readings(raw_df).select(*readings_table.spec.schema)
    return for_each_arrival(
        precipitation, warehouse, windows_table.spec.name, process_batch, interval
    )


def rain_windows(readings: DataFrame) -> DataFrame:
    """Return each city's six-hour windows with precipitation, sliding every three hours from midnight UTC."""
    heavy_threshold, _ = SCALES["rain"].bands[-1]
    return (
        readings.groupBy(
            "city", window("date", "6 hours", "3 hours").start.alias("window_start")
        )
        .agg(
            exact_sum("precipitation").alias("total_precipitation"),
            count("precipitation").alias("readings"),
            count_if(col("precipitation") >= heavy_threshold).alias("heavy_readings"),
        )
        .filter("total_precipitation > 0")
        .withColumn("day", local_day("window_start"))
    )


def _clean_readings(raw_df: DataFrame) -> DataFrame:
    return filter_valid_keys(clean(with_ingest_day(raw_df)))
