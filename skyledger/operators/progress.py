"""Load progress and reconciliation across the bronze, silver and gold layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
)

from skyledger.functions.calendar import Day
from skyledger.functions.times import (
    HOUR_S,
    is_in_days,
    local_day,
    local_midnight,
    is_within_day,
)
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.rules import PUBLISH_ROWS_PER_LOCATION


def latest_batch(bronze: DataFrame) -> DataFrame:
    """Return all rows with the latest ``ingested_at``."""
    return bronze.filter(
        col("ingested_at") == bronze.agg(F.max("ingested_at")).scalar()
    )


def batch_for_day(bronze: DataFrame, day: Day) -> DataFrame:
    """Return all rows ingested on ``day``, regardless of event time. Prunes partitions and row groups."""
    return filter_by_day(
        bronze.filter(is_in_days("ingest_day", [day])), "ingested_at", day
    )


def filter_by_day(df: DataFrame, timestamp_col: str, day: Day) -> DataFrame:
    """Return the rows whose ``timestamp_col`` falls on ``day``."""
    return df.filter(is_within_day(timestamp_col, day))


def _distinct_days(df: DataFrame) -> DataFrame:
    """Broadcast the distinct days. Their low cardinality makes them safe to broadcast and a poor shuffle key."""
    return broadcast(df.select("day").distinct())


def semi_join_on_day(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose ``day`` is in ``other``."""
    return df.join(_distinct_days(other), "day", "left_semi").selectExpr(*df.columns)


def anti_join_on_day(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows whose ``day`` is not in ``other``. Null days in ``other`` are ignored."""
    return df.join(_distinct_days(other), "day", "left_anti").selectExpr(*df.columns)


def _required_row_count(locations: DataFrame, rows_per_location: int) -> Column:
    return locations.agg(count("*") * rows_per_location).scalar()


def count_rows_by_day(
    silver: DataFrame,
    locations: DataFrame,
    rows_per_location: int = PUBLISH_ROWS_PER_LOCATION,
) -> DataFrame:
    """Count silver rows per day across all cities, and add the row count required for publication."""
    return (
        silver.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(count("*").alias("silver_rows"))
        .withColumn("rows_needed", _required_row_count(locations, rows_per_location))
    )


def get_publishable_days(
    silver: DataFrame,
    locations: DataFrame,
    rows_per_location: int = PUBLISH_ROWS_PER_LOCATION,
) -> DataFrame:
    """Return the days with enough silver rows to be published."""
    return (
        count_rows_by_day(silver, locations, rows_per_location)
        .filter("silver_rows >= rows_needed")
        .select("day")
    )


def publication_states(
    silver: DataFrame, gold: DataFrame, locations: DataFrame
) -> DataFrame:
    """Classify each day in silver as ``published``, ``pending`` (ready to publish) or ``held`` (too few rows)."""
    state = "CASE WHEN published THEN 'published' WHEN silver_rows >= rows_needed THEN 'pending' ELSE 'held' END"
    return (
        count_rows_by_day(silver, locations)
        .join(gold.selectExpr("day", "true AS published").distinct(), "day", "left")
        .selectExpr("day", "silver_rows", "rows_needed", f"{state} AS state")
        .orderBy("day")
    )


def count_rows_by_layer_and_day(
    bronze: DataFrame, silver_loads: DataFrame, gold: DataFrame
) -> DataFrame:
    """Count rows per layer and day: bronze by ingest day, silver by batch load day and gold by ``day``."""
    batches = bronze.groupBy("ingested_at").agg(count("*").alias("row_count"))
    loads = silver_loads.groupBy(
        "ingested_at", local_day("transformed_at").alias("day")
    ).count()
    bronze_counts = batches.select(
        lit("bronze").alias("layer"), local_day("ingested_at").alias("day"), "row_count"
    )
    silver_counts = loads.join(batches, "ingested_at", "left").selectExpr(
        "'silver' AS layer", "day", "count * coalesce(row_count, 0) AS row_count"
    )
    gold_counts = gold.filter("day IS NOT NULL").selectExpr(
        "'gold' AS layer", "day", "1L AS row_count"
    )
    return (
        bronze_counts.unionByName(silver_counts)
        .unionByName(gold_counts)
        .groupBy("layer", "day")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _count_rows_by_source(key_cols: list[str], **sources: DataFrame) -> DataFrame:
    """Count rows per key, with one column named after each source. A union needs only one shuffle and no join."""
    tagged = [
        df.selectExpr(*key_cols, f"'{name}' AS side") for name, df in sources.items()
    ]
    counts = [expr(f"count_if(side = '{name}') AS {name}") for name in sources]
    return reduce(DataFrame.unionByName, tagged).groupBy(*key_cols).agg(*counts)


def _get_publication_times(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each batch's rows in bronze and silver. A lower silver count indicates a missing or partial load."""
    return _count_rows_by_source(
        ["ingest_day", "ingested_at"], bronze_rows=bronze, silver_rows=silver
    )


def reconcile_loads(bronze: DataFrame, silver_loads: DataFrame) -> DataFrame:
    """Reconcile batches with the load log: ``loaded`` once, ``missing``, ``repeated``, or ``unknown`` to bronze."""
    state = (
        when(expr("bronze_rows = 0"), "unknown")
        .when(expr("loads = 0"), "missing")
        .when(expr("loads > 1"), "repeated")
        .otherwise("loaded")
    )
    counts = _count_rows_by_source(
        ["ingested_at"], bronze_rows=bronze, loads=silver_loads
    )
    return counts.withColumns(
        {"silver_rows": expr("bronze_rows * loads"), "state": state}
    )


def _publications(gold: DataFrame) -> DataFrame:
    """Return each day's first and last gold load times. One row per calendar day, so it is safe to broadcast."""
    timestamps = F.min("loaded_at").alias("first_published_at"), F.max(
        "loaded_at"
    ).alias("last_published_at")
    return broadcast(gold.groupBy("day").agg(*timestamps))


def get_late_rows(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the late-arriving rows that reached silver after their day was last written to gold."""
    late_rows = silver.join(_publications(gold), "day").filter(
        "transformed_at > last_published_at"
    )
    return late_rows.selectExpr(*silver.columns)


def publication_latency(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Compute the hours from the end of each day with readings to its last ingestion and its first publication.

    ``late_rows`` counts the readings ingested after the first publication, and is zero for unpublished days.
    """

    def hours_since_day_end(timestamp_col: str) -> Column:
        return (
            unix_seconds(timestamp_col) - unix_seconds(local_midnight("day + 1"))
        ) / HOUR_S

    return (
        bronze.filter("date IS NOT NULL")
        .withColumn("day", local_day("date"))
        .join(_publications(gold), "day", "left")
        .groupBy("day", "first_published_at")
        .agg(
            count("*").alias("readings"),
            F.max("ingested_at").alias("last_ingested_at"),
            expr("count_if(ingested_at > first_published_at) AS late_rows"),
        )
        .select(
            "day",
            "readings",
            hours_since_day_end("last_ingested_at").alias("hours_to_last_ingest"),
            hours_since_day_end("first_published_at").alias("hours_to_publish"),
            "late_rows",
        )
    )


def reconcile_gold(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """For published days, find the city-days that are missing, duplicated, orphaned or stale in gold versus bronze."""
    key_cols = ["city", "day"]
    published = (
        gold.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(count("*").alias("gold_rows"), F.max("loaded_at").alias("loaded_at"))
    )
    readings = semi_join_on_day(
        filter_valid_keys(bronze).withColumn("day", local_day("date")), gold
    )
    return (
        readings.groupBy(*key_cols, "ingested_at")
        .count()
        .join(published, key_cols, "full")
        .groupBy(*key_cols)
        .agg(
            expr("coalesce(max(gold_rows), 0) AS gold_rows"),
            expr("coalesce(sum(count), 0) AS raw_rows"),
            F.max("loaded_at").alias("loaded_at"),
            expr("sum(if(ingested_at > loaded_at, count, 0)) AS late_rows"),
        )
        .filter("gold_rows <> 1 OR raw_rows = 0 OR late_rows > 0")
    )


def classify_sync_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each row of a gold replica ``after`` a sync as ``inserted``, ``kept`` or ``replaced``."""
    key_cols = ["city", "day"]
    row_struct = struct(*after.columns)
    previous = before.groupBy(*key_cols).agg(
        count("*").alias("copies"), F.max(row_struct).alias("was")
    )
    is_unchanged = (col("copies") == 1) & (col("was") == row_struct)
    outcome = (
        when(isnull("copies"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("replaced")
    )
    return after.join(previous, key_cols, "left").select(
        *after.columns, outcome.alias("outcome")
    )
