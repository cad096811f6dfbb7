"""Create a warehouse and import the history of an existing one."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from skyledger import schemas
from skyledger.functions.times import is_in_days
from skyledger.operators.cleaning import clean
from skyledger.operators.days import collect_days, repartition_if_needed
from skyledger.operators.summary import summarise_days
from skyledger.sources.export import Export
from skyledger.sources.warehouse import CORE_TABLES, Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create the three layers and four core tables if they do not exist."""
    for spec in CORE_TABLES:
        warehouse.table(spec)


def set_up(warehouse: Warehouse, export: Export) -> None:
    """Create the tables and import an export's raw readings and audit log. Idempotent."""
    create_tables(warehouse)
    import_bronze(warehouse, export.bronze())
    import_audit_log(warehouse, export.read("check_log"))


def restore(warehouse: Warehouse, export: Export) -> None:
    """Restore from an export so that the next daily run resumes where the source warehouse left off."""
    set_up(warehouse, export)
    processed_rows = warehouse.bronze.read().join(
        export.read("silver_loads"), "ingested_at", "left_semi"
    )
    warehouse.silver.append_days(clean(processed_rows))
    import_gold_keys(warehouse, export.read("gold_keys"))


def rebuild_from_raw(warehouse: Warehouse, export: Export) -> None:
    """Import an export's raw readings, clean them all into silver, and recompute gold for its published days."""
    import_bronze(warehouse, export.bronze())
    warehouse.silver.append_days(clean(warehouse.bronze.read()))
    import_gold_days(warehouse, warehouse.silver.read(), export.read("gold_keys"))


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each of the four core tables."""
    row_counts = [
        warehouse.table(spec)
        .read()
        .selectExpr(
            f"'{spec.layer}' AS layer",
            f"'{spec.name}' AS table_name",
            "count(*) AS row_count",
        )
        for spec in CORE_TABLES
    ]
    return reduce(DataFrame.unionByName, row_counts)


def import_bronze(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Import raw readings, unchanged, for each ingest day missing from the warehouse."""
    warehouse.bronze.append_days(
        repartition_if_needed(bronze, "ingest_day"), laid_out=True
    )


def import_audit_log(warehouse: Warehouse, audit_log: DataFrame) -> None:
    """Import the audit entries that are not already in the warehouse."""
    warehouse.audit_log.append_new(audit_log, ["id"])


def import_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Clean raw readings and append the ingest days missing from silver. The input can be in any order."""
    warehouse.silver.append_days(clean(repartition_if_needed(bronze, "ingest_day")))


def import_gold_keys(warehouse: Warehouse, gold_keys: DataFrame) -> None:
    """Insert gold rows with null metrics for already published city-days so that they are not republished."""
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in schemas.GOLD.items()
        if name not in gold_keys.columns
    }
    warehouse.gold.append_days(gold_keys.withColumns(null_cols))


def import_gold_days(
    warehouse: Warehouse, silver: DataFrame, gold_keys: DataFrame
) -> None:
    """Recompute gold for the days published by the source warehouse, preserving their publication times."""
    # Safe to broadcast: there is only one row per calendar day.
    publication_times = broadcast(
        gold_keys.groupBy("day").agg(F.max("loaded_at").alias("loaded_at"))
    )
    readings = silver.filter(is_in_days("day", collect_days(gold_keys, "day")))
    warehouse.gold.append_days(summarise_days(readings).join(publication_times, "day"))
