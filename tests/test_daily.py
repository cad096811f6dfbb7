"""The daily run and its stages."""

import logging
import re

import pytest

from skyledger import schemas
from skyledger.operators.cleaning import clean
from skyledger.plans import daily
from skyledger.plans.ingest import REJECTED_ANSWERS, ingest
from skyledger.plans.setup import import_gold_keys
from skyledger.plans.transform import transform_latest, transform_missing
from tests.samples import (
    NOW,
    make_response_block,
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    count_by_column,
    make_daily_payloads,
    list_data_files,
    make_df,
    january_date,
    make_payload,
    make_reading,
    reopen_warehouse,
    make_silver_df,
    values,
)


def run(warehouse, locations, payloads):
    return daily.run_daily(
        warehouse, make_df(warehouse.spark, schemas.PAYLOADS, payloads), locations, NOW
    )


def sizes(warehouse):
    return [
        table.read().count()
        for table in (
            warehouse.bronze,
            warehouse.silver,
            warehouse.gold,
            warehouse.audit_log,
        )
    ]


def test_day_after_day(warehouse, locations):
    first = run(warehouse, locations, make_daily_payloads(1))
    assert (first.ingested, first.transformed, first.published) == (
        [january_date(1)],
    ) * 3
    assert values(first.checks, "status") == ["PASS"] * 5
    assert sizes(warehouse) == [48, 48, 2, 5]

    before = list_data_files(warehouse) - list_data_files(
        warehouse, "bronze", "check_log"
    )
    run(warehouse, locations, make_daily_payloads(1, hour=3))
    assert sizes(warehouse) == [48, 48, 2, 10]
    assert (
        list_data_files(warehouse) - list_data_files(warehouse, "bronze", "check_log")
        == before
    )

    run(warehouse, locations, [make_payload({"error": True}, utc_timestamp(2))])
    assert sizes(warehouse) == [48, 48, 2, 15]

    run(warehouse, locations, make_daily_payloads(2, hour=1))
    assert set(values(warehouse.gold.read(), "day", "hours_of_data")) == {
        (january_date(1), 16),
        (january_date(2), 24),
    }


def test_a_run_opens_no_file_of_a_settled_day(warehouse, locations):
    run(
        warehouse,
        locations,
        make_daily_payloads(1) + make_daily_payloads(2) + make_daily_payloads(3),
    )
    for file in list_data_files(warehouse):
        if re.search("day=2024-01-0[12]/", str(file)):
            file.write_text("damaged on purpose, so that reading it would fail")
    warehouse = reopen_warehouse(warehouse)
    assert run(warehouse, locations, []).transformed == []
    assert run(warehouse, locations, make_daily_payloads(4)).published == [
        january_date(4)
    ]


def test_a_settled_day_that_changes_in_either_layer_is_looked_at_again(
    spark, warehouse, locations
):
    run(
        warehouse,
        locations,
        make_daily_payloads(1) + make_daily_payloads(2) + make_daily_payloads(3),
    )
    warehouse.bronze.append(make_bronze_df(spark, [make_reading("Cora")]))
    warehouse.silver.replace_days(make_silver_df(spark, []), [january_date(2)])
    assert run(warehouse, locations, []).transformed == [
        january_date(1),
        january_date(2),
    ]
    assert sizes(warehouse)[:2] == [145, 145]


def test_an_empty_warehouse_is_checked_and_only_warned_about(
    warehouse, locations, caplog
):
    with caplog.at_level(logging.INFO, "skyledger"):
        run(warehouse, locations, [])
    assert sizes(warehouse) == [0, 0, 0, 5]
    assert "3 of 5 checks passed" in caplog.text
    assert [record.levelname for record in caplog.records].count("WARNING") == 1


@pytest.mark.parametrize(
    "stage", ["transform_unsettled", "publish_pending", "audit_latest"]
)
def test_a_run_that_stops_is_finished_by_the_next(
    warehouse, locations, monkeypatch, stage
):
    payloads = make_daily_payloads(1) + make_daily_payloads(2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, stage, lambda *_: 1 / 0)
        run(warehouse, locations, payloads)
    run(warehouse, locations, payloads)
    assert sizes(warehouse) == [96, 96, 4, 5]


def test_a_failed_location_is_reported_once_and_the_others_load(
    spark, warehouse, locations
):
    short = make_payload(make_response_block(1, rain=[0.0]), location_idx=1)
    refusal = make_payload({"error": True}, utc_timestamp(2))
    payloads = make_df(
        spark, schemas.PAYLOADS, [make_payload(make_response_block(1)), short, refusal]
    )
    assert [ingest(warehouse, payloads, locations) for _ in range(2)] == [
        [january_date(1)],
        [],
    ]
    assert count_by_column(warehouse.bronze.read(), "city") == {"Alba": 24}
    assert values(
        warehouse.table(REJECTED_ANSWERS).read(), "city", "reason", "body"
    ) == [
        ("Alba", "refused", refusal["body"]),
        ("Brix", "wrong_length", short["body"]),
    ]


def test_only_the_latest_batch_is_transformed_and_only_once(spark, warehouse):
    bronze = make_bronze_df(
        spark,
        make_daily_batch(1)
        + make_daily_batch(2)
        + make_daily_batch(2, ["Alba"], ingested_at=utc_timestamp(2, 1e-6)),
    )
    for now in (utc_timestamp(3), utc_timestamp(4)):
        transform_latest(warehouse, bronze, now)
    assert count_by_column(warehouse.silver.read(), "transformed_at") == {
        utc_timestamp(3): 24
    }


def test_transforming_can_be_limited_to_once_a_day(spark, warehouse):
    transform_latest(
        warehouse, make_bronze_df(spark, make_daily_batch(1)), utc_timestamp(2, 1)
    )
    transform_latest(
        warehouse,
        make_bronze_df(spark, make_daily_batch(2)),
        utc_timestamp(2, 15),
        once_per_day=True,
    )
    assert warehouse.silver.days() == [january_date(1)]
    transform_latest(
        warehouse,
        make_bronze_df(spark, make_daily_batch(2)),
        utc_timestamp(2, 16),
        once_per_day=True,
    )
    assert warehouse.silver.days() == [january_date(1), january_date(2)]


def test_a_half_written_batch_is_completed_even_beside_a_doubled_one(spark, warehouse):
    doubled = make_daily_batch(1)[:10]
    partial = make_daily_batch(1, ingested_at=utc_timestamp(1, 5))[:20]
    warehouse.silver.append(
        clean(make_bronze_df(spark, doubled * 2 + partial[:10]), utc_timestamp(2))
    )
    assert transform_missing(
        warehouse, make_bronze_df(spark, doubled + partial), NOW
    ) == [january_date(1)]
    added = [
        row_id
        for row_id, stamp in values(warehouse.silver.read(), "id", "transformed_at")
        if stamp == NOW
    ]
    assert added == [row["id"] for row in partial[10:]]
