"""The daily pipeline: ingest, transform, publish and audit."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.calendar import Day
from skyledger.plans.audit import audit_latest
from skyledger.plans.ingest import ingest, land_forecast, read_pending_payloads
from skyledger.plans.publish import publish_pending
from skyledger.plans.transform import transform_unsettled
from skyledger.sources.configuration import (
    ConfigurationError,
    Sources,
    load_sources,
    resolve_locations,
)
from skyledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    """Result of a daily run: the days written by each stage and the five audit entries."""

    ingested: list[Day]
    transformed: list[Day]
    published: list[Day]
    checks: DataFrame


def run_scheduled(warehouse: Warehouse, now: datetime) -> DailyRun:
    """Fetch using the warehouse's configured source and cities, then run the pipeline on all pending payloads."""
    locations = resolve_locations(warehouse)
    return run_daily(
        warehouse,
        fetch_pending_payloads(warehouse, load_sources(warehouse), locations, now),
        locations,
        now,
    )


def fetch_pending_payloads(
    warehouse: Warehouse, sources: Sources, locations: DataFrame, now: datetime
) -> DataFrame:
    """Land a new forecast and return all pending payloads. Raise if there is no source and nothing is pending."""
    if source := sources.forecasts(warehouse.spark):
        land_forecast(warehouse, source, locations, now)
    elif read_pending_payloads(warehouse).isEmpty():
        raise ConfigurationError(
            "There is no source to fetch from and nothing waiting. Run setup with --forecast-url."
        )
    return read_pending_payloads(warehouse)


def run_daily(
    warehouse: Warehouse, payloads: DataFrame, locations: DataFrame, now: datetime
) -> DailyRun:
    """Process landed payloads through bronze, silver and gold.

    Stages share state only through tables, so a run also completes any unfinished work from earlier runs.
    If nothing is pending, it only appends five audit entries.
    """
    warehouse.finish_rewrites()
    ingested = ingest(warehouse, payloads, locations)
    transformed = transform_unsettled(warehouse, now)
    published = publish_pending(warehouse, warehouse.silver.read(), locations, now)
    checks = audit_latest(warehouse, warehouse.bronze.read_last_day(), locations, now)
    return DailyRun(ingested, transformed, published, checks)
