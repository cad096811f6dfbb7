"""Test the physical plan properties that the pipeline relies on at scale."""

import re

import pytest

from skyledger.functions.times import is_in_days
from skyledger.operators import progress, reports
from skyledger.operators.quality import check_days, score_days, compute_quality_metrics
from skyledger.queries import steps
from skyledger.sources.export import Export
from tests.compare import data_folder, get_physical_plan
from tests.samples import make_daily_batch, make_bronze_df, january_date, make_silver_df


@pytest.fixture(scope="module")
def export(spark):
    return Export(spark, data_folder("sf0.001"))


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1]
        )
    )


def test_silver_has_no_shuffle_and_gold_has_one(export):
    assert "Exchange" not in get_physical_plan(export.silver())
    plan = get_physical_plan(export.gold())
    assert plan.count("Exchange") == 1
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


def test_reports_prune_unused_columns(export):
    headline_df = reports.headline_metrics(export.silver())
    assert get_scanned_columns(headline_df) == {
        "city",
        "date",
        "temperature_2m",
        "uv_index",
    }
    assert "hashpartitioning" not in get_physical_plan(headline_df)


def test_precipitation_comparison_salts_skewed_join_key(export):
    assert re.search(
        r"Join \[day#\d+, .*salt#\d+\]",
        get_physical_plan(reports.precipitation_comparison(export.gold())),
    )


def test_quality_checks_do_not_rescan_bronze(export):
    assert "weather_raw" not in get_physical_plan(
        check_days(export.bronze(), export.locations())
    )
    plan = get_physical_plan(
        check_days(
            export.bronze(),
            export.locations(),
            ["row_count", "null_check", "temperature_range"],
        )
    )
    assert plan.count("weather_raw") == plan.count("hashpartitioning") == 1


def test_deduplication_and_top_n_apply_group_limit_before_shuffle(export):
    for df in (export.current(), reports.top_cities(export.gold())):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(df),
        )


def test_response_body_is_parsed_once(export):
    assert (
        get_physical_plan(export.payload_answers().filter("reason IS NULL")).count(
            "from_json"
        )
        == 1
    )


def test_score_days_does_not_collect_missing_city_names(export):
    assert "collect_list(CASE" not in get_physical_plan(
        score_days(export.bronze(), export.locations())
    )


def test_quality_metrics_aggregate_hourly_batch_to_one_row_per_city(spark):
    assert (
        compute_quality_metrics(make_bronze_df(spark, make_daily_batch(1) * 3)).count()
        == 2
    )


@pytest.mark.parametrize("query", [steps.batch_for_day, steps.rows_loaded_on_day])
def test_both_day_bounds_are_pushed_down_to_parquet(spark, export, query):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", get_physical_plan(query(spark, export.folder))
    )[1]
    assert (
        "GreaterThanOrEqual(ingested_at" in pushed_filters
        and "LessThanOrEqual(ingested_at" in pushed_filters
    )


def test_day_filters_prune_bronze_and_silver_partitions(spark, warehouse):
    rows = make_daily_batch(1) + make_daily_batch(2) + make_daily_batch(9)
    warehouse.bronze.append_days(make_bronze_df(spark, rows))
    warehouse.silver.append_days(make_silver_df(spark, rows))
    bronze_files = progress.batch_for_day(
        warehouse.bronze.read(), january_date(2)
    ).inputFiles()
    silver_files = (
        warehouse.silver.read()
        .filter(is_in_days("day", [january_date(2)]))
        .inputFiles()
    )
    assert bronze_files and all(
        "/ingest_day=2024-01-02/" in path for path in bronze_files
    )
    assert silver_files and all("/day=2024-01-02/" in path for path in silver_files)
