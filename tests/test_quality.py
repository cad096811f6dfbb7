"""Test the five data quality checks and their diagnostics."""

import unicodedata

from skyledger.operators import diagnostics
from skyledger.operators.quality import check_batch, score_days
from skyledger.plans.quarantine import ACCEPTED_ROWS, QUARANTINED_ROWS, quarantine_rows
from tests.effort import capture_job_metrics, generate_readings
from tests.samples import (
    NAN,
    utc_timestamp,
    make_daily_batch,
    make_bronze_df,
    january_date,
    make_locations_df,
    make_reading,
    values,
)


def get_quality_results(spark, locations, rows):
    results_df = check_batch(make_bronze_df(spark, rows), locations)
    return {
        stage: tuple(fields)
        for stage, *fields in values(
            results_df, "stage", "status", "issues_found", "details"
        )
    }


def test_complete_batch_passes_all_checks(spark, locations):
    rows = make_daily_batch(1, uv_index=None)
    rows[0]["temperature_2m"], rows[1]["temperature_2m"] = -50, 60
    assert get_quality_results(spark, locations, rows) == {
        "row_count": ("PASS", 0, "Expected 48 rows, got 48"),
        "null_check": ("PASS", 0, "No nulls found"),
        "temperature_range": ("PASS", 0, "All temperatures in range"),
        "city_completeness": ("PASS", 0, "All cities present"),
        "duplicate_check": ("PASS", 0, "No duplicates found"),
    }


def test_invalid_batch_fails_all_checks(spark, locations):
    rows = [
        make_reading(temperature_2m=-50.001),
        make_reading(temperature_2m=60.001),
        make_reading(temperature_2m=NAN),
        make_reading("brix", temperature_2m=None),
        make_reading(None),
        make_reading(None, weather_code=NAN),
    ]
    assert get_quality_results(spark, locations, rows) == {
        "row_count": ("FAIL", 1, "Expected 48 rows, got 6"),
        "null_check": (
            "FAIL",
            3,
            "Nulls found: {'city': 2, 'temperature_2m': 2, 'weather_code': 1}",
        ),
        "temperature_range": ("FAIL", 2, "2 rows outside -50 to 60°C"),
        "city_completeness": ("FAIL", 1, "Missing cities: {'Brix'}"),
        "duplicate_check": ("FAIL", 3, "3 duplicate rows found"),
    }


def test_empty_batch_returns_results_for_all_checks(spark, locations):
    results = get_quality_results(spark, locations, [])
    assert len(results) == 5
    assert {
        stage: details
        for stage, (status, _, details) in results.items()
        if status == "FAIL"
    } == {
        "row_count": "Expected 48 rows, got 0",
        "city_completeness": "Missing cities: {'Alba', 'Brix'}",
    }


def test_score_days_lists_failed_checks_in_order(spark, locations):
    rows = (
        make_daily_batch(1)
        + make_daily_batch(2, ["Alba"])
        + make_daily_batch(2, ["Alba"], ingested_at=utc_timestamp(2, 5))[:1]
    )
    assert values(score_days(make_bronze_df(spark, rows), locations)) == [
        (january_date(1), 48, 5, True, ""),
        (january_date(2), 25, 2, False, "row_count,city_completeness,duplicate_check"),
    ]


def test_quarantine_separates_invalid_rows_from_valid_rows(spark, warehouse):
    rows = [
        make_reading(temperature_2m=99),
        make_reading(),
        make_reading(ingested_at=utc_timestamp(2)),
        make_reading("", uv_index=None),
        make_reading(None),
        make_reading(None),
    ]
    ids = [row["id"] for row in rows]
    quarantine_rows(warehouse, make_bronze_df(spark, rows))
    assert values(warehouse.table(ACCEPTED_ROWS).read(), "id") == ids[2:4]
    assert values(
        warehouse.table(QUARANTINED_ROWS).read(), "id", *diagnostics.FAULT_FLAGS
    ) == [
        (ids[0], False, True, False),
        (ids[1], False, False, True),
        (ids[4], True, False, False),
        (ids[5], True, False, True),
    ]

    quarantine_rows(warehouse, make_bronze_df(spark, rows[1:2]))
    assert warehouse.table(QUARANTINED_ROWS).read().isEmpty()
    assert values(warehouse.table(ACCEPTED_ROWS).read(), "id") == ids[1:3]


def test_quarantine_shuffles_only_invalid_rows_and_duplicate_candidates(
    spark, warehouse
):
    valid_df = generate_readings(spark)
    duplicates_df = valid_df.filter("id < 240").withColumn(
        "id", valid_df.id + 1_000_000
    )
    with capture_job_metrics(spark) as metrics:
        quarantine_rows(warehouse, valid_df.union(duplicates_df))
    assert 0 < metrics.shuffled_rows < 96_000 / 4
    assert values(warehouse.table(ACCEPTED_ROWS).read(), "id") == list(range(96_000))
    assert values(warehouse.table(QUARANTINED_ROWS).read(), "id") == list(
        range(1_000_000, 1_000_240)
    )


def test_unlisted_name_matching_normalises_case_spaces_and_unicode(spark):
    locations_df = make_locations_df(
        spark, dict.fromkeys(["Zürs", "ZÜRS", "Щука"], (0.0, 0.0))
    )
    expected_matches = {
        "": None,
        " zürs ": "ZÜRS",
        unicodedata.normalize("NFD", "Zürs"): "ZÜRS",
        "Zurs": None,
        "щУКА": "Щука",
    }
    expected_matches["\tZürs"] = None
    bronze_df = make_bronze_df(
        spark, [make_reading(city) for city in (*expected_matches, "Zürs", None)]
    )
    assert (
        dict(
            values(
                diagnostics.find_unlisted_names(bronze_df, locations_df),
                "city",
                "likely_city",
            )
        )
        == expected_matches
    )
