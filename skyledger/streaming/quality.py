"""Incrementally update the five data quality checks as each daily batch streams in."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skyledger import schemas
from skyledger.operators.cleaning import with_ingest_day
from skyledger.operators.days import collect_days, create_days_df
from skyledger.operators.quality import (
    METRICS_SCHEMA,
    METRICS_KEY,
    check_metrics,
    merge_quality_metrics,
    compute_quality_metrics,
)
from skyledger.rules import REQUIRED_COLUMNS
from skyledger.sources.tables import TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.runner import for_each_arrival

MICRO_BATCH_METRICS = TableSpec(
    "bronze",
    "arrival_tallies",
    {"arrival": "BIGINT", **METRICS_SCHEMA},
    ("ingest_day",),
)
LIVE_CHECKS = TableSpec(
    "bronze",
    "live_checks",
    schemas.select_fields(
        schemas.AUDIT_LOG,
        "ingest_day",
        "stage",
        "status",
        "rows_checked",
        "issues_found",
    ),
    ("ingest_day",),
)


def start_quality(
    raw_df: DataFrame,
    warehouse: Warehouse,
    locations: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``LIVE_CHECKS`` with check results over all rows received so far for each ingest day."""
    metrics_table = warehouse.table(MICRO_BATCH_METRICS)
    results_table = warehouse.table(LIVE_CHECKS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_days(batch_df, "ingest_day")
        batch_metrics = compute_quality_metrics(batch_df).withColumn(
            "arrival", lit(batch_id)
        )
        metrics_table.append_new(batch_metrics, ["arrival", *METRICS_KEY], days)
        cumulative_metrics = merge_quality_metrics(metrics_table.read(days))
        results_table.overwrite(
            check_metrics(
                cumulative_metrics,
                create_days_df(warehouse.spark, days, "ingest_day"),
                locations,
            )
        )

    readings = with_ingest_day(raw_df).select("ingest_day", *REQUIRED_COLUMNS)
    return for_each_arrival(
        readings, warehouse, LIVE_CHECKS.name, process_batch, interval
    )
