"""Plan and run backfills, replaying the export's recorded responses instead of calling the weather service."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.times import is_in_days, utc_now
from skyledger.operators import coverage, days, recovery
from skyledger.operators.answers import to_readings
from skyledger.operators.days import DayRange, create_days_df
from skyledger.operators.quality import score_days
from skyledger.operators.recovery import Mode
from skyledger.plans import setup
from skyledger.plans.backfill import backfill, fill_city_gaps, load_bronze
from skyledger.queries import EXPORT_DAY, EXPORT_SPAN
from skyledger.rules import MEASURES
from skyledger.session import checkpoint
from skyledger.sources.export import Export
from skyledger.sources.history import fetch_history
from skyledger.sources.warehouse import Warehouse


def backfill_missing(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Backfill the days in ``span`` that are missing from bronze, and return the gold rows written."""
    return _run_backfill(Export(spark, folder), span, Mode.MISSING, today)


def backfill_force(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Refetch every day in ``span``, overwriting existing data, and return the gold rows written."""
    return _run_backfill(Export(spark, folder), span, Mode.FORCE, today)


def _run_backfill(export: Export, span: DayRange, mode: Mode, today: date) -> DataFrame:
    warehouse = Warehouse.scratch(export.spark)
    now = utc_now()
    setup.rebuild_from_raw(warehouse, export)
    backfill(warehouse, export.history(), export.locations(), span, now, mode, today)
    return (
        warehouse.gold.read()
        .filter(col("loaded_at") == now)
        .select(*schemas.DAILY_SUMMARY)
    )


def bronze_backdated_append(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Load missing days into bronze only, each backdated to midnight of that day, and return the appended rows."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_bronze(warehouse, export.bronze())
    load_result = load_bronze(
        warehouse, export.history(), export.locations(), span, Mode.MISSING, today
    )
    return warehouse.bronze.read(load_result.days).select(
        "ingested_at", "city", "date", *MEASURES, "ingest_day"
    )


def backfill_city_gaps(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Insert only the fetched readings that are missing from bronze, and return them."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_bronze(warehouse, export.bronze())
    inserted = fill_city_gaps(
        warehouse, export.history(), export.locations(), span, today
    )
    return inserted.select("ingested_at", "city", "date", *MEASURES)


def backfill_summary(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Dry-run a backfill and return the outcome of each day in ``span`` under each of the three modes."""
    export = Export(spark, folder)
    locations = export.locations()
    days_df = create_days_df(spark, span.days())
    responses = fetch_history(export.history(), locations, days_df, today)
    fetched_scores = checkpoint(score_days(to_readings(responses), locations))
    stored_scores = checkpoint(
        score_days(
            export.bronze().filter(is_in_days("ingest_day", span.days())), locations
        )
    )
    scores = {
        Mode.MISSING: fetched_scores,
        Mode.FORCE: fetched_scores,
        Mode.REBUILD: stored_scores,
    }
    outcomes = [
        recovery.summarise_day_outcomes(
            recovery.days_to_process(days_df, stored_scores, mode), scores[mode], mode
        )
        for mode in Mode
    ]
    return reduce(DataFrame.unionByName, outcomes)


def backfill_request_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result, date range, and present and missing days for each logged request."""
    export = Export(spark, folder)
    return recovery.check_requests(export.read("backfill_requests"), export.bronze())


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned action (fetch, rebuild or skip) for each day of each logged request."""
    export = Export(spark, folder)
    return recovery.plan_requests(export.read("backfill_requests"), export.bronze())


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each logged request into one row per day."""
    ranges = recovery.resolve_requests(Export(spark, folder).read("backfill_requests"))
    return days.build_date_spine(
        ranges.select("request_id", "first_day", "last_day")
    ).select("request_id", "day")


def missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days of each logged request that are missing from bronze."""
    return recovery.days_to_process(
        date_spine(spark, folder), Export(spark, folder).bronze(), Mode.MISSING
    )


def rebuildable_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days of each logged request that can be rebuilt from bronze."""
    return recovery.days_to_process(
        date_spine(spark, folder), Export(spark, folder).bronze(), Mode.REBUILD
    )


def city_day_refetch_list(
    spark: SparkSession,
    folder: str,
    *,
    span: DayRange = EXPORT_SPAN,
    today: date = EXPORT_DAY
) -> DataFrame:
    """Return the (city, UTC day) pairs in ``span`` that have missing hours."""
    export = Export(spark, folder)
    return coverage.build_refetch_list(
        export.bronze(), export.locations(), create_days_df(spark, span.days()), today
    )
