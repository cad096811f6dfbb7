"""Track which ingest days are fully synced to silver, so that jobs can skip them without a scan.

A day's ``state`` is a fingerprint of its bronze and silver file names. Every write changes those names, so a
recorded fingerprint is valid until any job modifies the day. A lost or unwritten record is harmless: the next run
just rechecks that day.
"""

import hashlib
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger import schemas
from skyledger.functions.calendar import Day
from skyledger.functions.times import day_literal
from skyledger.sources.tables import TableSpec, partition_day
from skyledger.sources.warehouse import Warehouse

# One row per synced fingerprint and reading day, with the latest transform time of those readings.
SYNC_STATE = TableSpec(
    "silver",
    "settled_days",
    {
        "state": "STRING",
        **schemas.select_fields(schemas.SILVER, "ingest_day", "day", "transformed_at"),
    },
)


def get_unsynced_days(warehouse: Warehouse) -> list[Day]:
    """Return the ingest days that are new or have changed since they were last synced."""
    synced_states = {
        state
        for (state,) in warehouse.table(SYNC_STATE).read().select("state").collect()
    }
    return sorted(
        day
        for day, state in _fingerprint_days(warehouse).items()
        if state not in synced_states
    )


def mark_days_synced(warehouse: Warehouse, days: Collection[Day]) -> None:
    """Record that silver contains every bronze row for the given ingest days."""
    if days:
        map_args = ", ".join(
            f"{day_literal(day)}, '{state}'"
            for day, state in _fingerprint_days(warehouse, days).items()
        )
        max_transformed_at = F.max("transformed_at").alias("transformed_at")
        transform_times = (
            warehouse.silver.read(days)
            .groupBy("ingest_day", "day")
            .agg(max_transformed_at)
        )
        warehouse.table(SYNC_STATE).append(
            transform_times.withColumn("state", expr(f"map({map_args})[ingest_day]"))
        )


def get_latest_transform_times(warehouse: Warehouse) -> DataFrame:
    """Return ``day`` and ``transformed_at`` rows that include each day's latest. Scans only unsynced days of silver."""
    unsynced = warehouse.silver.read(get_unsynced_days(warehouse))
    return (
        warehouse.table(SYNC_STATE)
        .read()
        .select("day", "transformed_at")
        .union(unsynced.select("day", "transformed_at"))
    )


def _fingerprint_days(
    warehouse: Warehouse, days: Collection[Day] | None = None
) -> dict[Day, str]:
    digests = defaultdict(hashlib.sha256)
    for table in (warehouse.bronze, warehouse.silver):
        for partition, file_names in table.files(days).items():
            digests[partition_day(partition)].update(
                f"{partition}{file_names}".encode()
            )
    return {
        day: digest.hexdigest() for day, digest in digests.items() if day is not None
    }
