"""Data quality queries: the five checks, their diagnostics, and the audit log."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.functions.times import utc_now
from skyledger.operators import audit_log, coverage, diagnostics, quality, sketches
from skyledger.operators.progress import latest_batch
from skyledger.plans.audit import audit_latest, log_results
from skyledger.plans.quarantine import QUARANTINED_ROWS, quarantine_rows
from skyledger.plans.setup import import_audit_log
from skyledger.plans.sketches import read_coverage, update_coverage
from skyledger.sources.export import Export
from skyledger.sources.warehouse import Warehouse


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five quality checks on the latest batch without logging the results."""
    export = Export(spark, folder)
    return quality.check_batch(
        latest_batch(export.bronze()), export.locations()
    ).select(*schemas.CHECK_RESULT)


def quality_audit_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the checks stage and return the five entries it added to the audit log."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    import_audit_log(warehouse, export.read("check_log"))
    entries = audit_latest(warehouse, export.bronze(), export.locations(), utc_now())
    return entries.select("run_at", *schemas.CHECK_RESULT)


def quality_checks_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quality checks on every daily batch and return the logged results."""
    export = Export(spark, folder)
    results = quality.check_days(export.bronze(), export.locations())
    return log_results(Warehouse.scratch(spark), results, utc_now()).select(
        "ingest_day", *schemas.CHECK_RESULT
    )


def quality_verdict_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's quality score out of five and its failed checks."""
    export = Export(spark, folder)
    return quality.score_days(export.bronze(), export.locations())


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each daily batch has 24 rows per location."""
    return _run_check(Export(spark, folder), "row_count")


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count the required columns that contain nulls in each daily batch."""
    return _run_check(Export(spark, folder), "null_check")


def check_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the out-of-range temperatures in each daily batch."""
    return _run_check(Export(spark, folder), "temperature_range")


def check_city_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Check which configured cities are missing from each daily batch."""
    return _run_check(Export(spark, folder), "city_completeness")


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicate readings in each daily batch, excluding first occurrences."""
    return _run_check(Export(spark, folder), "duplicate_check")


def _run_check(export: Export, stage: str) -> DataFrame:
    return quality.check_days(export.bronze(), export.locations(), stages=[stage])


def missing_cities_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configured cities missing from each daily batch and when each was last ingested."""
    export = Export(spark, folder)
    return coverage.find_missing_cities(export.bronze(), export.locations())


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranges of missing hours for each configured city."""
    export = Export(spark, folder)
    return coverage.find_hourly_gaps(export.bronze(), export.locations())


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each duplicated (city, timestamp) key and how much its readings differ."""
    return diagnostics.find_duplicate_readings(Export(spark, folder).bronze())


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split bronze into accepted and quarantined rows, and return the latter with their fault flags."""
    warehouse = Warehouse.scratch(spark)
    quarantine_rows(warehouse, Export(spark, folder).bronze())
    return (
        warehouse.table(QUARANTINED_ROWS)
        .read()
        .select("id", "ingest_day", "city", "date", *diagnostics.FAULT_FLAGS)
    )


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 13 measures in each daily batch: missing values, min, max and mean."""
    return diagnostics.profile_measures(Export(spark, folder).bronze())


def contradictions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the readings in each daily batch with physical inconsistencies that the five checks do not cover."""
    return diagnostics.count_contradictions(Export(spark, folder).silver())


def unlisted_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unknown city names in bronze, each with its most likely match in the location list."""
    export = Export(spark, folder)
    return diagnostics.find_unlisted_names(export.bronze(), export.locations())


def approx_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per ingest day, and estimate distinct cities and readings per period from the sketches."""
    warehouse = Warehouse.scratch(spark)
    update_coverage(warehouse, Export(spark, folder).bronze())
    return read_coverage(warehouse)


def approx_heavy_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter cities in each daily batch, such as those caused by runaway retries."""
    return sketches.find_heavy_hitter_cities(Export(spark, folder).bronze())


def audit_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each check's monthly failure rate and latest failure."""
    return audit_log.compute_failure_rates(Export(spark, folder).read("check_log"))


def audit_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive failures of the same check in the audit log into incidents."""
    return audit_log.find_failure_streaks(Export(spark, folder).read("check_log"))
