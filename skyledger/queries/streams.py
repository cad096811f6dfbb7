"""Streaming jobs run on an export's tables. Each returns its output table once all input has been processed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.rules import MEASURES, REQUIRED_COLUMNS
from skyledger.sources.export import Export
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import layers, monitors, quality
from skyledger.streaming.runner import read_appended, replay

StreamingJob = Callable[[DataFrame, Warehouse], StreamingQuery]


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed payloads and return the resulting bronze table."""
    export = Export(spark, folder)
    warehouse = _replay_payloads(
        export, partial(layers.start_ingest, locations=export.locations())
    )
    return warehouse.bronze.read().selectExpr(
        "answer_id AS payload_id", "ingested_at", "city", "date", *MEASURES
    )


def stream_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed payloads through every layer and return the resulting gold table."""
    export = Export(spark, folder)
    warehouse = _replay_payloads(
        export, partial(layers.start_all_layers, locations=export.locations())
    )
    return warehouse.gold.read().select(*schemas.DAILY_SUMMARY)


def stream_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw readings and return the resulting silver table."""
    warehouse = _replay_readings(Export(spark, folder), layers.start_silver)
    return read_appended(warehouse, layers.STREAMED_SILVER)


def stream_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full backlog of raw readings, restart with no new input, and return the finalised days."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        layers.start_gold(
            Export(spark, folder).stream("weather_raw"), warehouse
        ).awaitTermination()
    return read_appended(warehouse, layers.STREAMED_GOLD)


def stream_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw readings and return the five quality check results for each daily batch."""
    export = Export(spark, folder)
    job = partial(quality.start_quality, locations=export.locations())
    return (
        _replay_readings(export, job, reading=REQUIRED_COLUMNS)
        .table(quality.LIVE_CHECKS)
        .read()
    )


def stream_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw readings and return the latest reading for each city."""
    warehouse = _replay_readings(
        Export(spark, folder), monitors.start_latest_conditions
    )
    return warehouse.table(monitors.LATEST_CONDITIONS).read().drop("bucket")


def stream_extreme_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw readings and return the extreme weather alerts raised."""
    export = Export(spark, folder)
    job = partial(monitors.start_extreme_alerts, locations=export.locations())
    warehouse = _replay_readings(export, job, reading=["weather_code"])
    return warehouse.table(monitors.EXTREME_ALERTS).read().drop("day")


def stream_rain_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw readings and return each city's six-hour windows with precipitation."""
    warehouse = _replay_readings(
        Export(spark, folder), monitors.start_rain_windows, reading=["precipitation"]
    )
    return warehouse.table(monitors.RAIN_WINDOWS).read().drop("day")


def _replay_payloads(export: Export, job: StreamingJob) -> Warehouse:
    warehouse = Warehouse.scratch(export.spark)
    replay(
        export.read("forecast_payloads"),
        schemas.PAYLOADS,
        "fetched_at",
        partial(job, warehouse=warehouse),
    )
    return warehouse


def _replay_readings(
    export: Export, job: StreamingJob, reading: Sequence[str] = MEASURES
) -> Warehouse:
    """Replay all raw readings through ``job``, dropping the measure columns not listed in ``reading``."""
    warehouse = Warehouse.scratch(export.spark)
    raw_readings = export.read("weather_raw").drop(*set(MEASURES).difference(reading))
    replay(
        raw_readings,
        schemas.RAW_READINGS,
        "ingested_at",
        partial(job, warehouse=warehouse),
    )
    return warehouse
