"""Upsert duplicate, revised and late-arriving readings into keyed tables, rewriting only the affected days."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, isnull, when

from skyledger import schemas
from skyledger.functions.calendar import Day
from skyledger.functions.times import is_in_days
from skyledger.operators.cleaning import (
    split_latest_readings,
    get_latest_readings,
    filter_valid_keys,
)
from skyledger.operators.days import collect_days, needs_repartition
from skyledger.operators.keys import MAX_BROADCAST_ROWS
from skyledger.operators.progress import get_late_rows
from skyledger.plans.publish import gold_rows
from skyledger.plans.settled import get_latest_transform_times
from skyledger.session import checkpoint
from skyledger.sources.tables import Table, TableSpec
from skyledger.sources.warehouse import Warehouse

CURRENT_READINGS = TableSpec(
    "silver", "weather_current", schemas.CURRENT_READINGS, ("day",), rebalance=False
)


def upsert_current(table: Table, silver: DataFrame) -> list[Day]:
    """Upsert cleaned rows into a table keyed by city and timestamp, and return the affected days.

    The most recently ingested row is kept, so upserts are idempotent and order-independent.
    """
    table.finish_rewrite()
    incoming = filter_valid_keys(silver).select(*table.spec.schema)
    days = collect_days(incoming, "day")
    if set(days).isdisjoint(table.days()):
        table.overwrite(_deduplicate_and_partition_by_day(incoming))
    else:
        table.rewrite(
            _deduplicate_and_partition_by_day(incoming.unionByName(table.read(days))),
            laid_out=True,
        )
    return days


def _deduplicate_and_partition_by_day(readings: DataFrame) -> DataFrame:
    """Return the latest readings, partitioned by day for writing. Rows with unique keys are shuffled only if needed."""
    if needs_repartition(readings, "day"):
        return get_latest_readings(readings).hint("rebalance", "day")
    unique_rows, deduplicated_rows = split_latest_readings(readings)
    return unique_rows.unionByName(deduplicated_rows.hint("rebalance", "day"))


def summarise_city_days(
    silver: DataFrame, city_days: DataFrame, now: datetime
) -> DataFrame:
    """Compute the gold rows for a materialised set of ``city_days``.

    A small key set is broadcast to filter ``silver`` before aggregation. Filtering by a large one would shuffle the
    readings, which costs more than aggregating them all.
    """
    join_keys = ["city", "day"]
    if city_days.count() <= MAX_BROADCAST_ROWS:
        return gold_rows(silver.join(broadcast(city_days), join_keys, "left_semi"), now)
    return gold_rows(silver, now).join(city_days, join_keys, "left_semi")


def merge_late_rows(
    warehouse: Warehouse, silver: DataFrame, late_rows: DataFrame, now: datetime
) -> DataFrame:
    """Recompute gold for each city-day in ``late_rows``, leaving all other gold rows unchanged.

    ``silver`` must contain all rows, including the late ones. Returns gold with an ``outcome`` column: ``inserted``
    if all of the row's readings were late, ``updated`` if some were, otherwise ``kept``.
    """
    join_keys = ["city", "day"]
    gold = warehouse.gold
    gold.finish_rewrite()
    affected = checkpoint(
        filter_valid_keys(late_rows)
        .groupBy(*join_keys)
        .agg(count("*").alias("late_rows"))
    )
    days = collect_days(affected, "day")
    if days:
        recomputed = summarise_city_days(
            silver.filter(is_in_days("day", days)), affected, now
        )
        gold.rewrite(
            gold.read(days)
            .join(affected, join_keys, "left_anti")
            .unionByName(recomputed)
        )
    outcome = (
        when(isnull("late_rows"), "kept")
        .when(expr("late_rows = hours_of_data"), "inserted")
        .otherwise("updated")
    )
    return (
        gold.read()
        .join(affected, join_keys, "left")
        .withColumn("outcome", outcome)
        .drop("late_rows")
    )


def merge_stored_late_rows(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Run ``merge_late_rows`` on rows that reached silver after their day was published, reading only those days."""
    days = collect_days(
        get_late_rows(get_latest_transform_times(warehouse), warehouse.gold.read()),
        "day",
    )
    silver = warehouse.silver.read().filter(is_in_days("day", days))
    return merge_late_rows(
        warehouse, silver, get_late_rows(silver, warehouse.gold.read(days)), now
    )
