"""The transform stage: from bronze to silver."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from skyledger.functions.calendar import Day
from skyledger.functions.times import is_in_days, to_local_date
from skyledger.operators.cleaning import clean
from skyledger.operators.days import collect_days
from skyledger.operators.progress import (
    latest_batch,
    _get_publication_times,
    filter_by_day,
)
from skyledger.plans.settled import (
    get_latest_transform_times,
    mark_days_synced,
    get_unsynced_days,
)
from skyledger.sources.warehouse import ROW_KEY, Warehouse

log = logging.getLogger(__name__)


def transform_latest(
    warehouse: Warehouse, bronze: DataFrame, now: datetime, once_per_day: bool = False
) -> None:
    """Clean the latest ``bronze`` batch and append it to silver, unless it is already loaded.

    With ``once_per_day``, skip the load if any row was transformed on the local date of ``now``.
    """
    if (
        once_per_day
        and not filter_by_day(
            get_latest_transform_times(warehouse), "transformed_at", to_local_date(now)
        ).isEmpty()
    ):
        log.info("Silver was already loaded on %s.", to_local_date(now))
        return
    warehouse.silver.append_new(clean(latest_batch(bronze), now), ROW_KEY)


def transform_unsettled(warehouse: Warehouse, now: datetime) -> list[Day]:
    """Incrementally sync silver with bronze, reading only the days that changed since the last sync."""
    days = get_unsynced_days(warehouse)
    transformed_days = (
        transform_missing(warehouse, warehouse.bronze.read(days), now, days)
        if days
        else []
    )
    mark_days_synced(warehouse, days)
    return transformed_days


def transform_missing(
    warehouse: Warehouse,
    bronze: DataFrame,
    now: datetime,
    days: Collection[Day] | None = None,
) -> list[Day]:
    """Clean and append the ``bronze`` rows missing from silver, and return the affected ingest days.

    A batch counts as loaded only when its silver row count reaches its bronze row count, so partial writes are
    completed. The comparison reads a single column that is constant within each file. If ``bronze`` is known to
    cover only certain days, pass them as ``days`` to prune the silver scan.
    """
    progress = _get_publication_times(bronze, warehouse.silver.read(days))
    pending_days = collect_days(
        progress.filter("silver_rows < bronze_rows"), "ingest_day"
    )
    warehouse.silver.append_new(
        clean(bronze.filter(is_in_days("ingest_day", pending_days)), now),
        ROW_KEY,
        pending_days,
    )
    log.info("Transformed batches of %d ingest day(s).", len(pending_days))
    return pending_days
