"""Streaming queries that incrementally update the bronze, silver and gold layers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_seconds, window
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.functions.times import epoch_hour, utc_now
from skyledger.operators.answers import payload_answers, to_readings
from skyledger.operators.cleaning import clean, filter_valid_keys, with_ingest_day
from skyledger.operators.summary import daily_aggregates
from skyledger.plans.audit import audit_days
from skyledger.plans.ingest import report_rejects
from skyledger.plans.journal import Effects
from skyledger.plans.publish import republish
from skyledger.rules import UTC_OFFSET_HOURS
from skyledger.session import cached
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import ROW_KEY, Warehouse
from skyledger.streaming.runner import append_to_files, for_each_arrival

STREAMED_SILVER = TableSpec(
    "silver", "weather_cleaned_stream", schemas.SILVER, ("ingest_day",)
)
# Daily windows close in order, so each file already holds one day and partitioning would only add small files.
STREAMED_GOLD = TableSpec("gold", "weather_daily_stream", schemas.DAILY_SUMMARY)

# Offset large enough to shift the earliest possible timestamp past the Unix epoch.
_CLOCK_LEAD_DAYS = 110_000_000


def start_ingest(
    payloads: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each valid payload into bronze exactly once, even with duplicate or late delivery.

    A redelivered payload keeps its timestamp, so deduplication scans only its ingest day partition.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with _parse_readings(batch_df, warehouse, locations) as readings:
            warehouse.bronze.append_new(readings, ROW_KEY)

    return for_each_arrival(payloads, warehouse, "ingest", process_batch, interval)


def start_all_layers(
    payloads: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load payloads into bronze and silver, recompute the affected gold days, and audit their ingest days."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = utc_now()
        with _parse_readings(batch_df, warehouse, locations) as readings:
            effects = Effects.of(readings)
            ingest_days = effects.ingest_days
            warehouse.bronze.append_new(readings, ROW_KEY, ingest_days)
            warehouse.silver.append_new(
                clean(readings.hint("rebalance", "ingest_day"), now),
                ROW_KEY,
                ingest_days,
            )
        if ingest_days:
            republish(warehouse, effects.touched_days, locations, now)
            audit_days(
                warehouse, ingest_days, locations, now, load_id=f"stream_{batch_id}"
            )

    return for_each_arrival(payloads, warehouse, "all_layers", process_batch, interval)


def start_silver(
    raw_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean raw readings and append them to ``STREAMED_SILVER``. The query is stateless and needs no shuffle."""
    return append_to_files(
        clean(with_ingest_day(raw_df)), warehouse, STREAMED_SILVER, interval
    )


def start_gold(
    raw_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    grace_hours: int = 2,
) -> StreamingQuery:
    """Append each city's daily summary to ``STREAMED_GOLD`` once event time is ``grace_hours`` past the day's end.

    Each open window keeps one small state row per city, evicted when the summary is emitted. Readings that arrive
    after that are dropped; use ``plans.merge`` to include them.

    Spark's watermark starts at the Unix epoch and would drop earlier days as late. The query therefore uses a synthetic
    event time that maps each local hour to one second and shifts every possible timestamp past the epoch.
    """
    event_time = timestamp_seconds(
        epoch_hour("date") + (UTC_OFFSET_HOURS + 24 * _CLOCK_LEAD_DAYS)
    )
    day_expr = f"date_from_unix_date(int(unix_seconds(window.start) div 24 - {_CLOCK_LEAD_DAYS}))"
    daily_summaries = (
        filter_valid_keys(clean(with_ingest_day(raw_df)))
        .withColumn("clock", event_time)
        .withWatermark("clock", f"{grace_hours} seconds")
        .groupBy("city", window("clock", "24 seconds"))
        .agg(*daily_aggregates())
        .withColumn("day", expr(day_expr))
    )
    return append_to_files(daily_summaries, warehouse, STREAMED_GOLD, interval)


@contextmanager
def _parse_readings(
    payloads: DataFrame, warehouse: Warehouse, locations: DataFrame
) -> Iterator[DataFrame]:
    """Report rejected payloads and yield readings from the valid ones, caching the parsed data within the context."""
    with cached(payload_answers(payloads, locations)) as responses:
        report_rejects(warehouse, responses)
        yield to_readings(responses)
