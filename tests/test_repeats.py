"""Test that deduplication shuffles only duplicate candidates and misses no duplicates."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from skyledger.models.faults import rank_faulty_days
from skyledger.operators import repeats
from skyledger.operators.cleaning import clean, get_latest_readings
from tests.effort import capture_job_metrics, generate_readings
from tests.samples import (
    NOW,
    utc_timestamp,
    make_bronze_df,
    make_locations_df,
    make_reading,
    values,
)


def test_duplicate_candidates_exclude_distinct_timestamps_and_batches(spark):
    timestamps = [
        utc_timestamp(1),
        utc_timestamp(1, 1),
        utc_timestamp(1, 0.25),
        utc_timestamp(2),
        utc_timestamp(1) + timedelta(microseconds=1),
        utc_timestamp(-30_000),
    ]
    unique_rows = [make_reading(date=timestamp) for timestamp in timestamps] + [
        make_reading(ingested_at=utc_timestamp(5))
    ]
    duplicate_rows = [
        make_reading(*key)
        for key in [
            ("Brix", utc_timestamp(1)),
            (None, utc_timestamp(1)),
            ("Cora", None),
            (None, None),
        ]
        * 2
    ]
    unique_df, candidates_df = repeats.split_duplicate_candidates(
        make_bronze_df(spark, unique_rows + duplicate_rows), "ingest_day"
    )
    assert values(unique_df, "id") == [row["id"] for row in unique_rows]
    assert values(candidates_df, "id") == [row["id"] for row in duplicate_rows]


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_bitmap_collisions_do_not_affect_latest_readings(spark, monkeypatch, words):
    monkeypatch.setattr(repeats, "_WORDS", words)
    initial_df = generate_readings(spark, cities=100)
    updates_df = initial_df.filter("id % 100 = 0").withColumn("id", col("id") + 10_000)
    expected_ids = sorted(
        row_id if row_id % 100 else row_id + 10_000 for row_id in range(4800)
    )
    assert (
        values(get_latest_readings(initial_df.union(updates_df)), "id") == expected_ids
    )


def test_rank_faulty_days_shuffles_less_than_half_of_input_rows(spark):
    silver_df = clean(generate_readings(spark), NOW)
    locations_df = make_locations_df(
        spark, {"City 0": (1.0, 2.0), "City 1": (1.0, 3.0)}
    )
    with capture_job_metrics(spark) as metrics:
        assert values(rank_faulty_days(silver_df, locations_df), "city") == [
            "City 0",
            "City 1",
        ]
    assert 0 < metrics.shuffled_rows < silver_df.count() / 2
