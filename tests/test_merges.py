"""Test upserts and dashboard dataset refreshes."""

import pytest
from pyspark.sql.functions import col, lit

from skyledger.operators.cleaning import clean
from skyledger.operators.summary import summarise_days
from skyledger.plans import dashboard
from skyledger.plans.merge import CURRENT_READINGS, merge_late_rows, upsert_current
from tests.effort import capture_job_metrics, generate_readings
from tests.samples import (
    NOW,
    utc_timestamp,
    make_daily_batch,
    count_by_column,
    january_date,
    make_reading,
    reopen_warehouse,
    make_silver_df,
    values,
)


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 0)])
def test_upsert_is_idempotent_and_order_independent(spark, warehouse, order):
    batches = [
        [
            make_reading(rain=1),
            make_reading("Brix", rain=1),
            make_reading(date=utc_timestamp(5), rain=1),
        ],
        [
            make_reading(ingested_at=utc_timestamp(2), rain=None),
            make_reading("Cora", rain=2),
            make_reading(None),
        ],
    ]
    table = warehouse.table(CURRENT_READINGS)
    for batch_idx in order:
        upsert_current(table, make_silver_df(spark, batches[batch_idx]))
    assert values(table.read(), "city", "day", "rain") == [
        ("Alba", january_date(1), None),
        ("Alba", january_date(5), 1.0),
        ("Brix", january_date(1), 1.0),
        ("Cora", january_date(1), 2.0),
    ]


def test_upsert_shuffles_only_duplicate_candidates(spark, warehouse):
    table = warehouse.table(CURRENT_READINGS)
    initial_df = generate_readings(spark, cities=4000)
    updates_df = initial_df.filter("id < 240").withColumns(
        {"id": col("id") + 1_000_000, "rain": lit(2.0)}
    )
    with capture_job_metrics(spark) as metrics:
        for batch_df in (initial_df, updates_df):
            upsert_current(table, clean(batch_df, NOW))
    assert 0 < metrics.shuffled_rows < 192_000 / 4
    assert count_by_column(table.read(), "rain") == {0.0: 192_000 - 240, 2.0: 240}


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, warehouse, crash_in_overwrite
):
    table = warehouse.table(CURRENT_READINGS)
    upsert_current(
        table,
        make_silver_df(spark, [make_reading(rain=1), make_reading("Brix", rain=1)]),
    )
    updates_df = make_silver_df(
        spark, [make_reading(ingested_at=utc_timestamp(2), rain=2)]
    )
    with crash_in_overwrite(CURRENT_READINGS.name):
        upsert_current(table, updates_df)
    assert table.read().isEmpty()
    table = reopen_warehouse(warehouse).table(CURRENT_READINGS)
    upsert_current(table, updates_df)
    assert values(table.read(), "city", "rain") == [("Alba", 2.0), ("Brix", 1.0)]


def test_dashboard_refresh_overwrites_previous_data(spark, warehouse):
    for rows in (make_daily_batch(1), make_daily_batch(5, ["Cora"])):
        dashboard.refresh_dashboard(
            warehouse, summarise_days(make_silver_df(spark, rows))
        )
    assert values(warehouse.table(dashboard.CARDS).read()) == [
        ("Cora", january_date(5), january_date(6), 2, 20.0, 20.0, 0.0)
    ]
    for spec in (dashboard.TREND, dashboard.PRECIPITATION):
        assert values(warehouse.table(spec).read(), "city", "day") == [
            ("Cora", january_date(5)),
            ("Cora", january_date(6)),
        ]
