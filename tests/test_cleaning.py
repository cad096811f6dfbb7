"""Edge case tests for the silver layer's cleaning rules."""

import math
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from skyledger import schemas
from skyledger.operators.cleaning import clean
from tests.samples import (
    NAN,
    NOW,
    utc_timestamp,
    make_bronze_df,
    make_current_readings_df,
    january_date,
    make_reading,
    make_silver_df,
    values,
)


def get_cleaned_values(spark, input_col, inputs, output_col):
    """Clean one reading per input, with that value in ``input_col``, and return ``output_col`` in input order."""
    silver_df = make_silver_df(
        spark, [make_reading(**{input_col: value}) for value in inputs]
    )
    return [value for _, value in values(silver_df, "id", output_col)]


@pytest.mark.parametrize(
    ("column", "output", "cases"),
    [
        (
            "weather_code",
            "weather_code",
            {
                27.0: 27,
                94.9: 94,
                -0.9: 0,
                3e9: None,
                math.inf: None,
                NAN: None,
                None: None,
            },
        ),
        (
            "visibility",
            "visibility",
            {
                27.400001: 27.4,
                0.125: 0.12,
                1.005: 1.0,
                1.015: 1.01,
                0.545: 0.55,
                2.675: 2.68,
                NAN: None,
                None: None,
            },
        ),
        (
            "temperature_2m",
            "heat_category",
            {
                9.99: "Cold",
                9.996: "Cool",
                17.99: "Cool",
                18: "Warm",
                25: "Hot",
                32: "Extreme",
                NAN: "Extreme",
            },
        ),
        (
            "precipitation",
            "rain_category",
            {
                0: "None",
                0.004: "None",
                -1: "Light",
                0.99: "Light",
                1: "Moderate",
                5: "Heavy",
                None: "Heavy",
            },
        ),
        (
            "wind_speed_10m",
            "wind_category",
            {
                9.99: "Calm",
                10: "Breezy",
                29.99: "Breezy",
                30: "Windy",
                59.99: "Windy",
                60: "Storm",
                None: "Storm",
            },
        ),
    ],
)
def test_cleans_and_categorises_boundary_values(spark, column, output, cases):
    assert get_cleaned_values(spark, column, cases, output) == list(cases.values())


def test_rounding_to_two_decimals_matches_numpy(spark):
    inputs = np.arange(-5_000, 15_000) / 1000
    assert get_cleaned_values(spark, "rain", inputs, "rain") == list(
        np.round(inputs, 2)
    )


def test_small_negatives_become_positive_zero(spark):
    (rounded,) = get_cleaned_values(spark, "rain", [-0.001], "rain")
    assert math.copysign(1, rounded) == 1


def test_flags_extreme_weather_codes(spark):
    codes = [*range(-1, 102), None]
    flags = get_cleaned_values(spark, "weather_code", codes, "is_extreme_weather")
    assert None not in flags
    assert [code for code, flag in zip(codes, flags) if flag] == [
        75,
        76,
        77,
        85,
        86,
        95,
        96,
        97,
        98,
        99,
    ]


def test_feels_hotter_uses_strict_comparison_on_rounded_doubles(spark):
    cases = {
        (20, 22): False,
        (20, 22.01): True,
        (20, 22.004): False,
        (0.47, 2.47): True,
    }
    cases |= {(None, 9): False, (9, NAN): False}
    silver_df = make_silver_df(
        spark,
        [
            make_reading(temperature_2m=air_temp, apparent_temperature=apparent_temp)
            for air_temp, apparent_temp in cases
        ],
    )
    assert [flag for _, flag in values(silver_df, "id", "feels_hotter")] == list(
        cases.values()
    )


def test_day_boundary_is_1600_utc(spark):
    timestamps = [
        utc_timestamp(1, 16) - timedelta(microseconds=1),
        utc_timestamp(1, 16),
        datetime(1969, 12, 31, 15, 59, tzinfo=UTC),
        None,
    ]
    assert get_cleaned_values(spark, "date", timestamps, "day") == [
        january_date(1),
        january_date(2),
        date(1969, 12, 31),
        None,
    ]


def test_keeps_all_rows_with_same_transform_timestamp(spark):
    silver_df = make_silver_df(
        spark,
        [
            make_reading(),
            make_reading(),
            make_reading(city=None),
            make_reading(date=None),
        ],
    )
    assert silver_df.dtypes == [
        (name, dtype.lower()) for name, dtype in schemas.SILVER.items()
    ]
    assert values(silver_df, "transformed_at") == [NOW] * 4


def test_strict_mode_rejects_missing_weather_code(spark):
    with pytest.raises(SparkRuntimeException, match="no usable weather code"):
        clean(
            make_bronze_df(spark, [make_reading(weather_code=NAN)]), strict=True
        ).collect()


def test_missing_measures_can_stay_unlabelled(spark):
    silver_df = clean(
        make_bronze_df(spark, [make_reading(temperature_2m=None, wind_speed_10m=99)]),
        label_missing=False,
    )
    assert values(silver_df, "heat_category", "wind_category") == [(None, "Storm")]


def test_deduplication_keeps_latest_ingested_row_including_nulls(spark):
    rows = [
        make_reading(ingested_at=utc_timestamp(2), temperature_2m=1),
        make_reading(ingested_at=utc_timestamp(2), temperature_2m=None),
        make_reading(ingested_at=utc_timestamp(1), temperature_2m=3),
        make_reading(city=None),
        make_reading(date=None),
    ]
    assert values(make_current_readings_df(spark, rows), "id", "temperature_2m") == [
        (rows[1]["id"], None)
    ]
