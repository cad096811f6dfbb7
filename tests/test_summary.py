"""Tests for the gold layer's daily aggregation rules."""

import math
import random
from fractions import Fraction

from skyledger import schemas
from skyledger.operators.summary import summarise_days
from tests.samples import (
    utc_timestamp,
    make_daily_batch,
    january_date,
    make_reading,
    make_silver_df,
    values,
)


def make_gold_df(spark, rows):
    return summarise_days(make_silver_df(spark, rows))


def test_daily_batch_splits_into_sixteen_and_eight_hours_across_days(spark):
    gold_df = make_gold_df(spark, make_daily_batch(1, ["Alba"]))
    assert gold_df.dtypes == [
        (name, dtype.lower()) for name, dtype in schemas.DAILY_SUMMARY.items()
    ]
    assert values(gold_df, "day", "hours_of_data") == [
        (january_date(1), 16),
        (january_date(2), 8),
    ]


def test_aggregates_ignore_nulls_and_all_null_total_is_zero(spark):
    gold_df = make_gold_df(
        spark,
        [
            make_reading(temperature_2m=value, precipitation=None)
            for value in (10, None, 20)
        ],
    )
    assert values(
        gold_df,
        "avg_temperature",
        "total_precipitation",
        "max_precipitation",
        "hours_of_data",
    ) == [(15.0, 0.0, None, 3)]


def test_dominant_category_is_mode_with_alphabetical_tiebreak(spark):
    temps_by_city = {"most": (30, 30, 5), "tie": (20, 30, 40)}
    gold_df = make_gold_df(
        spark,
        [
            make_reading(city, temperature_2m=temp)
            for city, temps in temps_by_city.items()
            for temp in temps
        ],
    )
    assert values(gold_df, "city", "dominant_heat_category") == [
        ("most", "Hot"),
        ("tie", "Extreme"),
    ]


def test_groups_by_exact_city_name_and_drops_null_keys(spark):
    rows = [make_reading(city) for city in ("Alba", "alba", "Alba ", "", None)] + [
        make_reading(date=None)
    ]
    assert values(make_gold_df(spark, rows), "city", "hours_of_data") == [
        ("", 1),
        ("Alba", 1),
        ("Alba ", 1),
        ("alba", 1),
    ]


def test_huge_and_infinite_values_do_not_fail_aggregation(spark):
    gold_df = make_gold_df(
        spark,
        [
            make_reading("huge", visibility=1e30),
            make_reading("endless", visibility=math.inf),
        ],
    )
    assert all(mean > 1e29 for mean in values(gold_df, "avg_visibility"))


def test_means_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    scaled_temps_by_city = {
        f"city {i}": [rng.randint(-5000, 5000) for _ in range(rng.choice([2, 4, 24]))]
        for i in range(300)
    }
    rows = [
        make_reading(city, utc_timestamp(1), temperature_2m=temp / 100)
        for city, temps in scaled_temps_by_city.items()
        for temp in temps
    ]
    expected = sorted(
        (city, round(Fraction(sum(temps), len(temps))) / 100)
        for city, temps in scaled_temps_by_city.items()
    )
    for num_partitions in (1, 7):
        gold_df = summarise_days(
            make_silver_df(spark, rows).repartition(num_partitions)
        )
        assert values(gold_df, "city", "avg_temperature") == expected
