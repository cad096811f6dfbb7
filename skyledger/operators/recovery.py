"""Backfill planning and per-day outcome reporting."""

from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, concat, expr, lit, when

from skyledger.functions.times import day_literal, local_day
from skyledger.operators.days import build_date_spine, day_array, cross_join_days
from skyledger.operators.progress import anti_join_on_day, semi_join_on_day
from skyledger.rules import ARCHIVE_DELAY_DAYS


class Mode(StrEnum):
    """Backfill mode, which determines the days in the date range to process."""

    MISSING = "missing"
    FORCE = "force"
    REBUILD = "rebuild"

    @classmethod
    def from_flags(cls, force: bool, skip_bronze: bool) -> "Mode":
        """Resolve the mode from flags. Rebuild takes precedence over force because it cannot lose raw data."""
        if skip_bronze:
            return cls.REBUILD
        return cls.FORCE if force else cls.MISSING


def endpoint_for(day: str, today: str) -> Column:
    """Return the API endpoint that serves ``day``: ``archive`` or ``forecast``."""
    return expr(
        f"if(datediff({today}, {day}) >= {ARCHIVE_DELAY_DAYS}, 'archive', 'forecast')"
    )


def days_to_process(days: DataFrame, bronze: DataFrame, mode: Mode) -> DataFrame:
    """Filter ``days`` by mode: days not in bronze (missing), all days (force) or days in bronze (rebuild)."""
    ingested_days = bronze.selectExpr("ingest_day AS day")
    if mode is Mode.MISSING:
        return anti_join_on_day(days, ingested_days)
    return semi_join_on_day(days, ingested_days) if mode is Mode.REBUILD else days


def history_requests(locations: DataFrame, days: DataFrame, today: date) -> DataFrame:
    """Build one API request per location and day, with the endpoint that serves that day."""
    requests = cross_join_days(
        locations, days.selectExpr("day AS target_day"), "target_day"
    )
    return requests.withColumn(
        "endpoint", endpoint_for("target_day", day_literal(today))
    )


def summarise_day_outcomes(
    days: DataFrame, check_summaries: DataFrame, mode: Mode
) -> DataFrame:
    """Return a status and note for each processed day, based on the check summaries of the non-empty batches."""
    no_data_note = (
        "No bronze data found" if mode is Mode.REBUILD else "API returned no data"
    )
    outcome = expr(
        "CASE WHEN all_passed THEN struct('OK' AS status, 'All checks passed' AS note)"
        " WHEN NOT all_passed THEN struct('WARN' AS status, 'Some checks failed' AS note)"
        f" ELSE struct('SKIPPED' AS status, '{no_data_note}' AS note) END"
    )
    return (
        days.join(check_summaries.withColumnRenamed("ingest_day", "day"), "day", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            f"'{mode}' AS mode",
            "day",
            "coalesce(rows_checked, 0) AS batch_rows",
            "outcome.*",
        )
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Validate each logged request, adding ``today``, ``verdict`` and, if it is valid, its first and last day."""
    verdict = (
        when(expr("(start_day IS NULL) = (last_days IS NULL)"), "bad_arguments")
        .when(expr("first_day > last_day"), "empty_range")
        .otherwise("ok")
    )
    bounds = {
        "first_day": expr(
            "coalesce(start_day, date_sub(today, greatest(last_days, 0)))"
        ),
        "last_day": expr(
            "coalesce(if(last_days IS NULL, end_day, NULL), date_sub(today, 1))"
        ),
    }
    return (
        requests.withColumn("today", local_day("requested_at"))
        .withColumns(bounds)
        .withColumn("verdict", verdict)
        .withColumns(
            {bound: expr(f"if(verdict = 'ok', {bound}, NULL)") for bound in bounds}
        )
    )


def check_requests(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each request's verdict, date range and day coverage in bronze, without exploding the range."""
    counts = {
        "days_in_range": expr("coalesce(datediff(last_day, first_day) + 1L, 0)"),
        "days_in_bronze": expr(
            "bigint(size(filter(ingested, day -> day >= first_day AND day <= last_day)))"
        ),
    }
    return (
        resolve_requests(requests)
        .withColumn("ingested", day_array(bronze, "ingest_day"))
        .withColumns(counts)
        .select("request_id", "verdict", "first_day", "last_day", *counts)
        .withColumn("days_missing", expr("days_in_range - days_in_bronze"))
    )


def plan_requests(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return one row per valid request and day in its range, with the action a backfill would take."""
    ranges = resolve_requests(requests).select(
        "request_id", "today", "first_day", "last_day", "force_reload", "skip_bronze"
    )
    # One row per calendar day, so it is small enough to broadcast.
    ingested_days = broadcast(
        bronze.selectExpr("ingest_day AS day", "true AS in_bronze").distinct()
    )
    action = (
        when(expr("skip_bronze AND in_bronze"), "rebuild")
        .when(expr("skip_bronze OR (in_bronze AND NOT force_reload)"), "skip")
        .otherwise(concat(lit("fetch_"), endpoint_for("day", "today")))
    )
    return (
        build_date_spine(ranges)
        .join(ingested_days, "day", "left")
        .fillna({"in_bronze": False})
        .select("request_id", "day", "in_bronze", action.alias("action"))
    )
