"""Test that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from skyledger.operators.sketches import QUANTILES, find_heavy_hitter_cities
from skyledger.plans.sketches import read_coverage, update_coverage
from skyledger.queries import checks, weather
from skyledger.queries.definitions import load_sql
from tests.compare import data_folder, run_sql
from tests.samples import make_daily_batch, make_bronze_df, values


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def bronze(folder):
    return run_sql(load_sql("bronze"), folder).to_pandas().dropna(subset="city")


def test_percentile_rank_error_is_within_one_percent(spark, folder, bronze):
    estimates = weather.approx_measure_percentiles(spark, folder).collect()
    assert len(estimates) == 3 * (bronze["city"].nunique() + 1)
    for row in estimates:
        group = bronze if row.city is None else bronze[bronze["city"] == row.city]
        measure_values = group[row.measure].dropna().to_numpy()
        assert row.value_count == len(measure_values)
        for name, quantile in QUANTILES.items():
            assert row[name] in measure_values
            assert (
                np.sum(measure_values < row[name])
                <= (quantile + 0.01) * len(measure_values) + 1
            )
            assert (
                np.sum(measure_values <= row[name])
                >= (quantile - 0.01) * len(measure_values) - 1
            )


def test_coverage_error_is_within_five_percent(spark, folder, bronze):
    readings_pdf = bronze.dropna(subset="date")
    periods = {("all", None): readings_pdf}
    periods |= {
        ("day", day): group for day, group in readings_pdf.groupby("ingest_day")
    }
    months = readings_pdf["ingest_day"].map(lambda day: day.replace(day=1))
    periods |= {
        ("month", month): group for month, group in readings_pdf.groupby(months)
    }
    estimates = checks.approx_coverage(spark, folder).collect()
    assert len(estimates) == len(periods)
    for row in estimates:
        group = periods[row.grain, row.period_start]
        assert row.row_count == len(group)
        assert row.distinct_cities == pytest.approx(group["city"].nunique(), rel=0.05)
        assert row.distinct_readings == pytest.approx(
            len(group.drop_duplicates(["city", "date"])), rel=0.05
        )


def test_update_coverage_overwrites_day_and_counts_empty_city_name(spark, warehouse):
    update_coverage(
        warehouse, make_bronze_df(spark, make_daily_batch(1) + make_daily_batch(2))
    )
    update_coverage(
        warehouse, make_bronze_df(spark, make_daily_batch(2, ["", "Alba", "Alba"]))
    )
    assert values(read_coverage(warehouse).where("grain = 'all'")) == [
        ("all", None, 120, 3, 96)
    ]


def test_heavy_hitters_are_within_error_bounds(spark, folder, bronze):
    exact_counts = bronze.groupby(["ingest_day", "city"]).size()
    shares = exact_counts / exact_counts.groupby("ingest_day").transform("sum")
    heavy_hitters = {
        (day, city): counts
        for day, city, *counts in checks.approx_heavy_cities(spark, folder).collect()
    }
    assert (
        set(shares[shares >= 0.05].index)
        <= set(heavy_hitters)
        <= set(shares[shares >= 0.04].index)
    )
    for (day, city), (estimate, batch_rows) in heavy_hitters.items():
        assert batch_rows == exact_counts[day].sum()
        assert abs(estimate - exact_counts[day, city]) <= 0.01 * batch_rows


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    city_expr = "CASE WHEN id % 1000 < 50 THEN '' WHEN id % 1000 < 89 THEN 'nearly' ELSE string(id) END AS city"
    df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        "DATE'2024-01-01' AS ingest_day", city_expr
    )
    assert values(find_heavy_hitter_cities(df), "city", "estimated_rows") == [
        ("", pytest.approx(10_000, abs=2_000))
    ]
