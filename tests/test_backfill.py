"""Tests for backfill date ranges, modes and request planning."""

from datetime import date

import pytest

from skyledger import schemas
from skyledger.operators.days import DayRange
from skyledger.operators.recovery import Mode, check_requests, plan_requests
from skyledger.plans.daily import run_daily
from skyledger.sources.export import TABLES
from skyledger.sources.history import RecordedHistory
from tests.samples import (
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    count_by_column,
    make_df,
    january_date,
    values,
)


def make_history_source(spark, blocks):
    return RecordedHistory(make_df(spark, schemas.RECORDED_BLOCKS, blocks))


def load(warehouse, locations, rows):
    """Load raw readings through all layers to simulate earlier daily runs."""
    warehouse.bronze.append_days(make_bronze_df(warehouse.spark, rows))
    run_daily(
        warehouse,
        make_df(warehouse.spark, schemas.PAYLOADS, []),
        locations,
        utc_timestamp(20),
    )


def collect_alba_gold_rows(warehouse, *columns):
    return values(warehouse.gold.read().filter("city = 'Alba'"), "day", *columns)


def test_resolves_date_ranges():
    assert DayRange.resolve(
        january_date(31), last_days=3, end=january_date(2)
    ).days() == [january_date(28), january_date(29), january_date(30)]
    assert DayRange.resolve(january_date(31), start=january_date(29)).days() == [
        january_date(29),
        january_date(30),
    ]
    assert DayRange.resolve(
        january_date(31), start=january_date(5), end=january_date(5)
    ).days() == [january_date(5)]


@pytest.mark.parametrize(
    "arguments",
    [
        {},
        {"start": january_date(1), "last_days": 1},
        {"last_days": 0},
        {"start": january_date(9), "end": january_date(8)},
    ],
)
def test_rejects_invalid_date_ranges(arguments):
    with pytest.raises(ValueError):
        DayRange.resolve(january_date(31), **arguments)


def test_rebuild_mode_takes_precedence_over_force():
    assert Mode.from_flags(force=True, skip_bronze=True) is Mode.REBUILD


def test_validates_and_plans_requests_with_extreme_date_ranges(spark):
    date_ranges = [
        {"request_id": 1, "start_day": date(2000, 1, 1)},
        {"request_id": 2, "last_days": -(2**31)},
    ]
    common_fields = {
        "requested_at": utc_timestamp(2, 16),
        "force_reload": False,
        "skip_bronze": False,
    }
    requests_df = make_df(
        spark,
        TABLES["backfill_requests"],
        [common_fields | date_range for date_range in date_ranges],
    )
    bronze_df = make_bronze_df(spark, make_daily_batch(1))
    num_days = (january_date(3) - date(2000, 1, 1)).days
    assert values(
        check_requests(requests_df, bronze_df),
        "verdict",
        "days_in_range",
        "days_in_bronze",
    ) == [
        ("empty_range", 0, 0),
        ("ok", num_days, 1),
    ]
    action_counts = count_by_column(
        plan_requests(requests_df, bronze_df).distinct(), "action"
    )
    assert action_counts == {
        "fetch_archive": num_days - 4,
        "fetch_forecast": 3,
        "skip": 1,
    }
