"""Tests for compaction and city name repair, including crash recovery."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from skyledger.operators import keys
from skyledger.plans.compaction import compact
from skyledger.plans.names import repair_city_names
from tests.compare import assert_same_rows
from tests.effort import capture_job_metrics, generate_readings
from tests.samples import (
    NAN,
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    list_data_files,
    make_reading,
    reopen_warehouse,
    make_silver_df,
    values,
)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, warehouse, crash_in_overwrite
):
    warehouse.silver.append(make_silver_df(spark, make_daily_batch(9)).coalesce(1))
    already_compact_files = list_data_files(warehouse)
    warehouse.silver.append(
        make_silver_df(
            spark, make_daily_batch(1, rain=NAN) + [make_reading(None, None)] * 9
        ).repartition(4)
    )
    expected_rows = warehouse.silver.read().toArrow()
    with crash_in_overwrite("weather_cleaned"):
        compact(warehouse.silver)
    silver_table = reopen_warehouse(warehouse).silver
    compact(silver_table)
    assert_same_rows(silver_table.read(), expected_rows)
    assert [len(file_names) for file_names in silver_table.files().values()] == [1] * 5
    files_after_compaction = list_data_files(warehouse)
    compact(silver_table)
    assert already_compact_files < files_after_compaction == list_data_files(warehouse)


def test_compaction_keeps_multiple_files_for_large_partition(spark, warehouse):
    for city_prefix in "ABCDEFGHIJKL":
        warehouse.bronze.append(
            make_bronze_df(
                spark, make_daily_batch(1, [f"{city_prefix}{i}" for i in range(200)])
            )
        )
    compact(
        warehouse.bronze,
        target_bytes=sum(file.stat().st_size for file in list_data_files(warehouse))
        // 3,
    )
    assert 2 <= len(list_data_files(warehouse, "bronze", "weather_raw")) <= 4
    assert warehouse.bronze.read().count() == 12 * 200 * 24


def test_large_partitions_are_compacted_without_shuffling_or_buffering(
    spark, warehouse
):
    for batch_index in range(3):
        warehouse.bronze.append(
            generate_readings(spark).withColumn("id", xxhash64("id", lit(batch_index)))
        )
    expected_rows = warehouse.bronze.read().toArrow()
    original_conf = spark.conf.getAll
    with capture_job_metrics(spark) as metrics:
        compact(warehouse.bronze)
    assert (metrics.shuffled_rows, metrics.memory_bytes) == (0, 0)
    assert [len(file_names) for file_names in warehouse.bronze.files().values()] == [
        1,
        1,
    ]
    assert_same_rows(warehouse.bronze.read(), expected_rows)
    assert spark.conf.getAll == original_conf
