"""Test readings outside Python's date range, using synthetic responses with deliberately extreme timestamps."""

from datetime import date

import pytest
from pyspark.sql.functions import col, unix_date

from skyledger import schemas
from skyledger.functions.calendar import to_epoch_day, from_epoch_day, parse_day
from skyledger.operators.days import collect_days, create_days_df
from skyledger.plans.daily import run_daily
from tests.samples import (
    NOW,
    make_response_block,
    utc_timestamp,
    make_daily_payloads,
    make_df,
    january_date,
    make_payload,
    values,
)

EPOCH_DAYS = [
    -106_751_991,
    -1_000_000,
    -719_163,
    -719_162,
    0,
    2_932_896,
    2_932_897,
    19_723_000,
    106_751_991,
]


def test_dates_round_trip_through_spark_and_strings_in_order(spark):
    days = [from_epoch_day(epoch_day) for epoch_day in EPOCH_DAYS]
    assert (days[3], days[5]) == (date.min, date.max)
    days_df = create_days_df(spark, reversed(days))
    assert collect_days(days_df, "day") == days
    formatted_days = values(
        days_df.select(unix_date("day").alias("number"), col("day").cast("string"))
    )
    assert [
        (epoch_day, to_epoch_day(parse_day(date_str)))
        for epoch_day, date_str in formatted_days
    ] == list(zip(EPOCH_DAYS, EPOCH_DAYS))


@pytest.mark.parametrize(
    "start_s", [int(utc_timestamp(1).timestamp()) * 1000, -(10**11)]
)
def test_daily_run_continues_after_out_of_range_dates(
    spark, warehouse, locations, start_s
):
    out_of_range_block = make_response_block(1, steps=96, interval_s=900) | {
        "start_s": start_s,
        "end_s": start_s + 86_400,
    }
    for payloads in (
        [*make_daily_payloads(1), make_payload(out_of_range_block)],
        make_daily_payloads(2),
        make_daily_payloads(3),
    ):
        result = run_daily(
            warehouse, make_df(spark, schemas.PAYLOADS, payloads), locations, NOW
        )
    assert (result.ingested, result.transformed, result.published) == (
        [january_date(3)],
    ) * 3
    assert (
        warehouse.silver.read().count()
        == warehouse.bronze.read().count()
        == 3 * 48 + 96
    )
    assert len(warehouse.gold.days()) > 3
