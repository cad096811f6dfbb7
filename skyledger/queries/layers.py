"""Queries that build and maintain the warehouse layers: setup, the daily stages, and merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.times import utc_now
from skyledger.operators import progress
from skyledger.operators.answers import summarize_fetches, payload_answers
from skyledger.operators.cleaning import clean
from skyledger.plans import merge, setup
from skyledger.plans.daily import run_daily, run_scheduled
from skyledger.plans.ingest import LANDED_PAYLOADS, ingest
from skyledger.plans.names import repair_city_names
from skyledger.plans.publish import gold_rows, publish_pending
from skyledger.plans.transform import transform_latest, transform_missing
from skyledger.rules import MEASURES
from skyledger.sources.configuration import Sources, store_locations, store_sources
from skyledger.sources.export import Export
from skyledger.sources.warehouse import Warehouse


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Run warehouse setup twice with the export's raw and audit history, and return each table's row count."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        setup.set_up(warehouse, export)
    return setup.count_table_rows(warehouse)


def silver_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the full bronze history."""
    warehouse = Warehouse.scratch(spark)
    setup.import_silver(warehouse, Export(spark, folder).bronze())
    return warehouse.silver.read()


def gold_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the full bronze history: one weather summary per city and day."""
    warehouse = Warehouse.scratch(spark)
    warehouse.gold.append_days(gold_rows(Export(spark, folder).silver(), utc_now()))
    return warehouse.gold.read().select(*schemas.DAILY_SUMMARY)


def ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest stage on the landed payloads and return the rows it appended to bronze."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_bronze(warehouse, export.bronze())
    loaded_days = ingest(
        warehouse, export.read("forecast_payloads"), export.locations()
    )
    return warehouse.bronze.read(loaded_days).select(
        "ingested_at", "ingest_day", "city", "date", *MEASURES
    )


def transform_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform stage on the latest batch and return the rows it appended to silver."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    now = utc_now()
    setup.import_silver(warehouse, export.loaded_batches())
    transform_latest(warehouse, export.bronze(), now)
    return warehouse.silver.read_last_day().filter(col("transformed_at") == now)


def silver_append_once(spark: SparkSession, folder: str) -> DataFrame:
    """Load every batch missing from silver and return the appended rows."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    now = utc_now()
    setup.import_silver(warehouse, export.loaded_batches())
    days = transform_missing(warehouse, export.bronze(), now)
    return warehouse.silver.read(days).filter(col("transformed_at") == now)


def gold_publish_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Run the gold stage and return the rows it published."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_gold_keys(warehouse, export.read("gold_keys"))
    return warehouse.gold.read(
        publish_pending(warehouse, export.silver(), export.locations(), utc_now())
    )


def gold_append_new_days(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every day missing from gold, with no row count threshold, and return the appended rows."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_gold_keys(warehouse, export.read("gold_keys"))
    days = publish_pending(
        warehouse, export.silver(), export.locations(), utc_now(), rows_per_location=0
    )
    return warehouse.gold.read(days)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily pipeline on the exported warehouse and return the gold rows it published."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.restore(warehouse, export)
    run = run_daily(
        warehouse, export.read("forecast_payloads"), export.locations(), utc_now()
    )
    return warehouse.gold.read(run.published)


def daily_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled job on a new warehouse once per recorded fetch, and return metrics for each run."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    store_locations(warehouse, export.locations())
    store_sources(
        warehouse, Sources(recorded_forecasts=export.path("forecast_payloads"))
    )
    tables = warehouse.bronze, warehouse.silver, warehouse.gold, warehouse.audit_log
    metrics = []
    for run_at in sorted(
        export.read("forecast_payloads")
        .select("fetched_at")
        .distinct()
        .toArrow()[0]
        .to_pylist()
    ):
        checks_passed = (
            run_scheduled(warehouse, run_at).checks.filter("status = 'PASS'").count()
        )
        metrics.append(
            (run_at, *(table.read().count() for table in tables), checks_passed)
        )
    count_fields = {
        f"{layer}_rows": "BIGINT" for layer in ("bronze", "silver", "gold", "audit")
    }
    runs = spark.createDataFrame(
        metrics,
        schemas.to_ddl({"run_at": "TIMESTAMP", **count_fields, "checks_passed": "INT"}),
    )
    responses = payload_answers(
        warehouse.table(LANDED_PAYLOADS).read(), export.locations()
    )
    return (
        summarize_fetches(responses, export.locations())
        .withColumnRenamed("ingested_at", "run_at")
        .join(runs, "run_at")
    )


def city_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and gold, fix misspelt city names, and return all gold rows with their reassigned reading counts."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    setup.import_silver(warehouse, export.bronze())
    warehouse.gold.append_days(gold_rows(warehouse.silver.read(), utc_now()))
    reassigned_counts = repair_city_names(warehouse, export.locations(), utc_now())
    gold = warehouse.gold.read().select(*schemas.DAILY_SUMMARY)
    return gold.join(reassigned_counts, ["city", "day"], "left").fillna(
        {"refiled_rows": 0}
    )


def silver_upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the loaded batches, then the late ones, into a table with one current row per city and timestamp."""
    export = Export(spark, folder)
    table = Warehouse.scratch(spark).table(merge.CURRENT_READINGS)
    for batches in (export.loaded_batches(), export.late_batches()):
        merge.upsert_current(table, clean(batches))
    return table.read()


def gold_merge_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold from the loaded batches, merge in late-arriving data, and return each row with its merge outcome."""
    export = Export(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.gold.append_days(gold_rows(clean(export.loaded_batches()), utc_now()))
    merged = merge.merge_late_rows(
        warehouse, export.silver(), clean(export.late_batches()), utc_now()
    )
    return merged.select(*schemas.DAILY_SUMMARY, "outcome")


def layer_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per layer and day."""
    export = Export(spark, folder)
    return progress.count_rows_by_layer_and_day(
        export.bronze(), export.read("silver_loads"), export.read("gold_keys")
    )


def pending_gold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publication state of each day with readings: published, ready or held back."""
    export = Export(spark, folder)
    return progress.publication_states(
        export.silver(), export.read("gold_keys"), export.locations()
    )


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile published gold against bronze and return the mismatched (city, day) pairs."""
    export = Export(spark, folder)
    return progress.reconcile_gold(export.bronze(), export.read("gold_keys"))


def silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the batches missing or duplicated in silver, which determine the days to rebuild."""
    export = Export(spark, folder)
    return progress.reconcile_loads(export.bronze(), export.read("silver_loads"))


def publication_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latency from the end of each day to data completeness and to publication."""
    export = Export(spark, folder)
    return progress.publication_latency(export.bronze(), export.read("gold_keys"))
