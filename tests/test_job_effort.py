"""Test that incremental jobs do not shuffle existing historical data."""

import pytest

from skyledger.operators.cleaning import clean
from skyledger.operators.days import create_days_df
from skyledger.plans.setup import import_gold_days
from skyledger.queries import backfills, layers
from skyledger.rules import MEASURES
from skyledger.session import checkpoint
from skyledger.sources.export import TABLES
from skyledger.sources.history import RecordedHistory, fetch_history
from tests.effort import (
    assert_history_is_not_shuffled,
    capture_job_metrics,
    generate_readings,
)
from tests.samples import (
    NOW,
    utc_timestamp,
    count_by_column,
    make_df,
    january_date,
    make_locations_df,
    values,
)

JOBS = [
    backfills.backfill_force,
    backfills.backfill_missing,
    layers.daily_refresh,
    backfills.backfill_city_gaps,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_does_not_shuffle_history(spark, tmp_path, job):
    assert_history_is_not_shuffled(spark, job, str(tmp_path))


def generate_locations(spark, num_cities=2000):
    return make_locations_df(
        spark, {f"City {i}": (1.0, 2.0) for i in range(num_cities)}
    )


def generate_random_blocks(spark, num_cities=2000):
    """Generate one block per city for 1 January, with random values so that the data does not compress."""
    hourly_sql = ", ".join(
        f"transform(sequence(1, 24), hour -> rand({seed})) AS {name}"
        for seed, name in enumerate(MEASURES)
    )
    time_axis_exprs = (
        f"{int(utc_timestamp(1).timestamp())}L AS start_s",
        f"{int(utc_timestamp(2).timestamp())}L AS end_s",
        "3600L AS interval_s",
    )
    request_exprs = (
        "id AS location_idx",
        "DATE'2024-01-01' AS target_day",
        "'archive' AS endpoint",
    )
    return checkpoint(
        spark.range(num_cities).selectExpr(
            "id AS block_id",
            *request_exprs,
            *time_axis_exprs,
            f"struct({hourly_sql}) AS hourly",
        )
    )


def test_fetch_history_shuffles_recorded_arrays_once(spark):
    blocks_df = generate_random_blocks(spark)
    with capture_job_metrics(spark) as baseline_metrics:
        checkpoint(blocks_df.repartition("block_id"))
    with capture_job_metrics(spark) as metrics:
        responses_df = fetch_history(
            RecordedHistory(blocks_df),
            generate_locations(spark),
            create_days_df(spark, [january_date(1)]),
            january_date(31),
        )
    assert metrics.shuffled_bytes < 1.5 * baseline_metrics.shuffled_bytes
    assert count_by_column(
        responses_df.filter("city = 'City ' || answer_id"), "reason"
    ) == {None: 2000}


def test_import_gold_days_aggregates_only_published_days(spark, warehouse):
    keys_df = make_df(
        spark,
        TABLES["gold_keys"],
        [
            {"day": day, "loaded_at": utc_timestamp(3)}
            for day in (january_date(2), january_date(2), None)
        ],
    )
    with capture_job_metrics(spark) as metrics:
        import_gold_days(
            warehouse, clean(generate_readings(spark, days=6), NOW), keys_df
        )
    assert metrics.shuffled_rows < 4 * 2000
    assert count_by_column(warehouse.gold.read(), "day") == {january_date(2): 2000}
    assert count_by_column(warehouse.gold.read(), "hours_of_data") == {24: 2000}
