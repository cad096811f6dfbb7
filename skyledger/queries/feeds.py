"""Queries on the weather service's daily and history feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import answers, locations, payloads, recovery
from skyledger.operators.days import DayRange, create_days_df
from skyledger.plans.backfill import fetch_days
from skyledger.plans.ingest import REJECTED_ANSWERS, report_rejects
from skyledger.queries import EXPORT_DAY, EXPORT_SPAN
from skyledger.rules import MEASURES
from skyledger.sources.export import Export
from skyledger.sources.warehouse import Warehouse


def forecast_source(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landed payload as a block, an error response or malformed text, and describe each block."""
    export = Export(spark, folder)
    return payloads.describe_payloads(
        export.read("forecast_payloads"), export.locations()
    )


def attach_location(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the city of each recorded block by its location index."""
    export = Export(spark, folder)
    blocks = answers.decode_blocks(export.read("hourly_blocks"))
    return locations.attach_city(blocks, export.locations()).select(
        "block_id", "location_idx", "city"
    )


def explode_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each valid recorded block into one row per time step, with its city name."""
    readings = answers.to_readings(Export(spark, folder).block_answers())
    return readings.selectExpr(
        "answer_id AS block_id", "target_day", "endpoint", "city", "date", *MEASURES
    )


def isolate_bad_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the recorded blocks that cannot be loaded and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    report_rejects(warehouse, Export(spark, folder).block_answers())
    rejected_blocks = warehouse.table(REJECTED_ANSWERS).read()
    return rejected_blocks.selectExpr(
        "answer_id AS block_id",
        "location_idx",
        "city",
        "target_day",
        "endpoint",
        "reason",
    )


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union the readings from the daily and history feeds."""
    export = Export(spark, folder)
    daily = answers.to_readings(export.payload_answers())
    history = answers.to_readings(export.block_answers())
    return answers.union_feeds(daily, history).select(
        "feed", "answer_id", "city", "date", *MEASURES
    )


def rows_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows from both feeds per configured city and in total."""
    export = Export(spark, folder)
    return answers.count_rows_per_location(
        export.payload_answers(), export.block_answers(), export.locations()
    )


def history_source(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Return the endpoint requested for each location and past day, and the block received, if any."""
    export = Export(spark, folder)
    requests = recovery.history_requests(
        export.locations(), create_days_df(spark, span.days()), today
    )
    return (
        export.history()
        .reply(requests)
        .select("target_day", "endpoint", "location_idx", "city", "block_id")
    )


def history_fetch(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Fetch the days in ``span`` and return the backdated bronze rows."""
    export = Export(spark, folder)
    days = create_days_df(spark, span.days())
    readings = fetch_days(
        Warehouse.scratch(spark), export.history(), export.locations(), days, today
    )
    return readings.selectExpr(
        "answer_id AS block_id",
        "target_day",
        "endpoint",
        "ingested_at",
        "city",
        "date",
        *MEASURES
    )
