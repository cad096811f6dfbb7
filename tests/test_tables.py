"""Tests for warehouse tables and idempotent writes."""

import pyarrow.parquet as pq
import pytest

from skyledger.plans import setup
from skyledger.session import (
    checkpoint,
    override_settings,
    ensure_folder,
    shared_folder,
    unique_name,
)
from skyledger.sources.warehouse import CORE_TABLES, ROW_KEY, Warehouse
from tests.compare import assert_same_rows
from tests.effort import capture_job_metrics, generate_readings
from tests.samples import (
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    count_by_column,
    list_data_files,
    january_date,
    make_reading,
    reopen_warehouse,
    make_silver_df,
    values,
)


def test_new_tables_are_empty_and_match_schema(warehouse):
    setup.create_tables(warehouse)
    for spec in CORE_TABLES:
        assert warehouse.spark.catalog.tableExists(
            f"{warehouse.prefix}{spec.layer}.{spec.name}"
        )
        assert warehouse.table(spec).read().dtypes == [
            (name, dtype.lower()) for name, dtype in spec.schema.items()
        ]
    assert values(setup.count_table_rows(warehouse), "row_count") == [0] * 4


def test_warehouse_can_be_reopened_from_root_path(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "the team's data"), f"{unique_name('test')}_"
    )
    warehouse.bronze.append_days(
        make_bronze_df(spark, make_daily_batch(1) + make_daily_batch(3))
    )
    assert reopen_warehouse(warehouse).bronze.days() == [
        january_date(1),
        january_date(3),
    ]
    assert reopen_warehouse(warehouse).bronze.read_last_day().count() == 48


def test_rejects_table_registered_to_another_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "hourly"), f"{unique_name('test')}_")
    setup.create_tables(warehouse)
    setup.create_tables(Warehouse(spark, f"{warehouse.root}/", warehouse.prefix))
    with pytest.raises(ValueError, match="another table"):
        setup.create_tables(
            Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.prefix)
        )


def test_append_days_skips_existing_days(spark, warehouse):
    warehouse.bronze.append_days(make_bronze_df(spark, make_daily_batch(1)[:5]))
    files_before = list_data_files(warehouse)
    warehouse.bronze.append_days(
        make_bronze_df(spark, make_daily_batch(1) + make_daily_batch(2))
    )
    assert count_by_column(warehouse.bronze.read(), "ingest_day") == {
        january_date(1): 5,
        january_date(2): 48,
    }
    assert files_before < list_data_files(warehouse)


@pytest.mark.parametrize(
    ("layer", "load"),
    [("bronze", setup.import_bronze), ("silver", setup.import_silver)],
)
def test_import_of_history_clustered_by_day_avoids_shuffle(
    spark, warehouse, layer, load
):
    readings_df = generate_readings(spark)
    with capture_job_metrics(spark) as metrics:
        load(warehouse, readings_df)
    assert metrics.shuffled_rows < 100
    assert_same_rows(
        getattr(warehouse, layer).read().select(*ROW_KEY), readings_df.select(*ROW_KEY)
    )


def test_import_of_unclustered_history_writes_one_file_per_day(spark, warehouse):
    setup.import_bronze(warehouse, generate_readings(spark).repartition(8))
    assert [len(file_names) for file_names in warehouse.bronze.files().values()] == [
        1,
        1,
    ]
    assert count_by_column(warehouse.bronze.read(), "ingest_day") == {
        january_date(1): 48_000,
        january_date(2): 48_000,
    }


@pytest.mark.parametrize(
    ("layer", "load"),
    [("bronze", setup.import_bronze), ("silver", setup.import_silver)],
)
def test_constant_readings_compress_to_under_one_byte_per_row(
    spark, warehouse, layer, load
):
    readings_df = generate_readings(spark)
    load(warehouse, readings_df)
    assert (
        sum(file.stat().st_size for file in list_data_files(warehouse, layer))
        < readings_df.count()
    )


def test_append_new_completes_partial_write_idempotently(spark, warehouse):
    rows = [make_reading(None, None), *make_daily_batch(1), *make_daily_batch(2)]
    warehouse.silver.append_new(make_silver_df(spark, rows[:20]), ROW_KEY)
    for _ in range(2):
        warehouse.silver.append_new(make_silver_df(spark, rows), ROW_KEY)
    assert values(warehouse.silver.read(), "id") == [row["id"] for row in rows]


def test_completing_a_partial_write_adds_one_file_per_partition(spark, warehouse):
    rows = make_daily_batch(1)
    warehouse.silver.append_new(make_silver_df(spark, rows[:2]), ROW_KEY)
    files_before = list_data_files(warehouse)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.silver.append_new(make_silver_df(spark, rows), ROW_KEY)
    assert sorted(
        file.parent.name for file in list_data_files(warehouse) - files_before
    ) == ["day=2024-01-01", "day=2024-01-02"]
    assert values(warehouse.silver.read(), "id") == [row["id"] for row in rows]


def test_timestamps_are_stored_as_int64_regardless_of_session_config(spark, warehouse):
    with override_settings(spark, {"spark.sql.parquet.outputTimestampType": "INT96"}):
        warehouse.bronze.append_days(make_bronze_df(spark, make_daily_batch(1)))
    (file,) = list_data_files(warehouse)
    physical_types = {
        column.name: column.physical_type for column in pq.read_metadata(file).schema
    }
    assert physical_types["ingested_at"] == physical_types["date"] == "INT64"


def test_replace_days_drops_partitions_without_replacement_rows(spark, warehouse):
    stale_rows = [make_reading(date=None), make_reading(date=utc_timestamp(20))]
    warehouse.silver.append_days(
        make_silver_df(
            spark,
            stale_rows
            + make_daily_batch(1)
            + make_daily_batch(2)
            + make_daily_batch(3),
        )
    )
    warehouse.silver.replace_days(
        make_silver_df(spark, make_daily_batch(1)[:3]),
        [january_date(1), january_date(2)],
    )
    for instance in (warehouse, reopen_warehouse(warehouse)):
        assert instance.silver.days() == [january_date(1), january_date(3)]
        assert count_by_column(instance.silver.read(), "ingest_day") == {
            january_date(1): 3,
            january_date(3): 48,
        }


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    warehouse.bronze.append_days(make_bronze_df(spark, make_daily_batch(1)))
    bronze_df = make_bronze_df(
        spark, make_daily_batch(1, rain=1.0) + make_daily_batch(2, rain=2.0)
    ).repartition(4)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.bronze.overwrite(
            bronze_df.withColumn("rain", 1 / (bronze_df.rain - 2))
        )
    assert count_by_column(reopen_warehouse(warehouse).bronze.read(), "rain") == {
        0.0: 48
    }


def test_scratch_warehouse_uses_shared_folder(spark):
    assert Warehouse.scratch(spark).root.startswith(
        ensure_folder(spark, shared_folder(spark))
    )
    assert checkpoint(spark.range(3)).count() == 3
