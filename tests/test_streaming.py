"""Tests for streaming jobs across incremental loads, restarts and replayed micro-batches."""

import os
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.plans.ingest import REJECTED_ANSWERS
from skyledger.sources.export import Export
from skyledger.streaming import layers, monitors, quality, runner
from skyledger.streaming.runner import read_appended, read_parquet_stream
from tests.samples import (
    utc_timestamp,
    make_daily_batch,
    count_by_column,
    make_daily_payloads,
    list_data_files,
    make_df,
    january_date,
    make_payload,
    make_reading,
    values,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Append rows to the landing directory, start a new query, and wait for it to finish."""

    def write_and_run(start_query, rows, schema=schemas.RAW_READINGS):
        landing_path = str(tmp_path / "landing")
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            landing_path
        )
        for is_last_attempt in (False, True):
            query = start_query(
                read_parquet_stream(spark, landing_path, schema), warehouse
            )
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                if is_last_attempt or "stopped before the commit" not in str(error):
                    raise
            else:
                return query

    return write_and_run


@pytest.fixture(autouse=True)
def replay_the_second_arrival(monkeypatch):
    """Force a replay by failing once after the second micro-batch is written but before Spark commits it."""
    failed_queries = []

    def start_foreach_batch_with_failure(stream, warehouse, name, load, interval):
        def load_then_fail(batch_df, batch_id):
            load(batch_df, batch_id)
            if batch_id == 1 and not failed_queries:
                failed_queries.append(name)
                raise RuntimeError("stopped before the commit")

        return runner.for_each_arrival(
            stream, warehouse, name, load_then_fail, interval
        )

    for module in (layers, monitors, quality):
        monkeypatch.setattr(
            module, "for_each_arrival", start_foreach_batch_with_failure
        )


def test_ingest_deduplicates_payloads_regardless_of_lateness(
    warehouse, locations, deliver
):
    start_query = partial(layers.start_ingest, locations=locations)
    first_batch = [*make_daily_payloads(1), make_payload("")]
    for batch in (
        first_batch,
        make_daily_payloads(20) + make_daily_payloads(1, hour=2),
        first_batch,
    ):
        deliver(start_query, batch, schemas.PAYLOADS)
    assert count_by_column(warehouse.bronze.read(), "ingested_at") == {
        utc_timestamp(1): 48,
        utc_timestamp(1, 2): 48,
        utc_timestamp(20): 48,
    }
    assert values(warehouse.table(REJECTED_ANSWERS).read(), "reason") == ["unreadable"]


def test_all_layers_publish_complete_days_and_apply_updates(
    warehouse, locations, deliver
):
    start_query = partial(layers.start_all_layers, locations=locations)
    alba, brix = make_daily_payloads(2)
    hours_after_each_batch = []
    for batch in ([alba], [brix, alba], make_daily_payloads(1)):
        deliver(start_query, batch, schemas.PAYLOADS)
        hours_after_each_batch.append(
            values(
                warehouse.gold.read().filter("city = 'Alba'"), "day", "hours_of_data"
            )
        )
    assert hours_after_each_batch == [
        [],
        [(january_date(2), 16)],
        [(january_date(1), 16), (january_date(2), 24)],
    ]
    assert warehouse.silver.read().count() == warehouse.bronze.read().count() == 96
    assert count_by_column(warehouse.audit_log.read(), "ingest_day") == {
        january_date(1): 5,
        january_date(2): 10,
    }


def test_silver_writes_each_row_exactly_once(warehouse, deliver):
    batches = [
        make_daily_batch(5),
        [make_reading(None, None, weather_code=None), *make_daily_batch(1)],
        [],
    ]
    for batch in batches:
        deliver(layers.start_silver, batch)
    stored_ids = values(read_appended(warehouse, layers.STREAMED_SILVER), "id")
    assert stored_ids == [row["id"] for batch in batches for row in batch]


def test_gold_finalizes_day_and_evicts_state_after_two_hour_watermark(
    warehouse, deliver
):
    def read_published_days():
        return values(
            read_appended(warehouse, layers.STREAMED_GOLD), "day", "hours_of_data"
        )

    just_before_cutoff = utc_timestamp(1, 18) - timedelta(microseconds=1)
    deliver(
        layers.start_gold,
        [
            make_reading(date=utc_timestamp(1, 3)),
            make_reading(date=just_before_cutoff),
            make_reading(None, utc_timestamp(9)),
        ],
    )
    assert read_published_days() == []

    query = deliver(
        layers.start_gold,
        [
            make_reading(date=utc_timestamp(1, 1)),
            make_reading(date=utc_timestamp(1, 18)),
        ],
    )
    assert read_published_days() == [(january_date(1), 2)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1

    deliver(
        layers.start_gold,
        [
            make_reading(date=utc_timestamp(1, 5)),
            make_reading(date=utc_timestamp(2, 18)),
        ],
    )
    assert read_published_days() == [(january_date(1), 2), (january_date(2), 2)]


def test_gold_publishes_days_before_1970(warehouse, deliver):
    pre_epoch_timestamps = [
        utc_timestamp(1, 15).replace(year=year) for year in (1500, 1965)
    ]
    deliver(
        layers.start_gold,
        [
            make_reading(date=timestamp)
            for timestamp in (*pre_epoch_timestamps, utc_timestamp(1))
        ],
    )
    assert values(read_appended(warehouse, layers.STREAMED_GOLD), "day") == [
        timestamp.date() for timestamp in pre_epoch_timestamps
    ]


def test_quality_checks_update_as_partial_batches_arrive(warehouse, locations, deliver):
    start_query = partial(quality.start_quality, locations=locations)
    failures = []
    for batch in (
        make_daily_batch(1, ["Alba"]),
        make_daily_batch(1, ["Brix"]) + make_daily_batch(2),
        [make_reading()],
    ):
        deliver(start_query, batch)
        failed_checks_df = (
            warehouse.table(quality.LIVE_CHECKS).read().filter("status = 'FAIL'")
        )
        failures.append(
            values(failed_checks_df, "stage", "rows_checked", "issues_found")
        )
    assert failures == [
        [("city_completeness", 24, 1), ("row_count", 24, 1)],
        [],
        [("duplicate_check", 49, 1), ("row_count", 49, 1)],
    ]
    assert warehouse.table(quality.LIVE_CHECKS).read().count() == 10


def test_latest_conditions_upsert_revisions_and_ignore_older_readings(
    warehouse, deliver
):
    deliver(
        monitors.start_latest_conditions,
        [
            make_reading(date=utc_timestamp(5)),
            make_reading("Brix"),
            make_reading("Cora", utc_timestamp(3)),
        ],
    )
    revisions = [
        make_reading(
            date=utc_timestamp(4), ingested_at=utc_timestamp(9), temperature_2m=1
        ),
        make_reading("Brix", utc_timestamp(6), temperature_2m=2),
        make_reading(
            "Cora", utc_timestamp(3), ingested_at=utc_timestamp(9), temperature_2m=None
        ),
    ]
    deliver(monitors.start_latest_conditions, revisions)
    assert values(
        warehouse.table(monitors.LATEST_CONDITIONS).read(),
        "city",
        "date",
        "temperature_2m",
    ) == [
        ("Alba", utc_timestamp(5), 20.0),
        ("Brix", utc_timestamp(6), 2.0),
        ("Cora", utc_timestamp(3), None),
    ]


def test_latest_conditions_overwrite_only_affected_partitions_and_recover_from_crash(
    warehouse, deliver, crash_in_overwrite
):
    deliver(
        monitors.start_latest_conditions, [make_reading(f"city {i}") for i in range(99)]
    )
    files_before = list_data_files(warehouse, "gold", "latest_conditions")
    with crash_in_overwrite("latest_conditions"):
        deliver(
            monitors.start_latest_conditions, [make_reading("city 7", utc_timestamp(2))]
        )
    deliver(monitors.start_latest_conditions, [])
    assert count_by_column(
        warehouse.table(monitors.LATEST_CONDITIONS).read(), "date"
    ) == {utc_timestamp(1): 98, utc_timestamp(2): 1}
    assert len(files_before - list_data_files(warehouse)) == 1


def test_alerts_are_deduplicated_and_never_retracted(warehouse, locations, deliver):
    start_query = partial(monitors.start_extreme_alerts, locations=locations)
    deliver(
        start_query,
        [
            make_reading(weather_code=95),
            make_reading(date=utc_timestamp(1, 0.5), weather_code=95.9),
            make_reading(weather_code=94.9),
        ],
    )
    deliver(
        start_query,
        [
            make_reading(weather_code=95),
            make_reading(weather_code=0),
            make_reading("Cora", utc_timestamp(20), weather_code=75),
        ],
    )
    assert values(warehouse.table(monitors.EXTREME_ALERTS).read().drop("day")) == [
        ("Alba", utc_timestamp(1), 95, 1.0, 2.0),
        ("Cora", utc_timestamp(20), 75, None, None),
    ]


def test_rain_windows_apply_revisions_across_midnight(warehouse, deliver):
    def read_rain_windows():
        return values(warehouse.table(monitors.RAIN_WINDOWS).read().drop("city", "day"))

    deliver(
        monitors.start_rain_windows,
        [make_reading(date=utc_timestamp(1, 15), precipitation=5)],
    )
    deliver(
        monitors.start_rain_windows,
        [make_reading(date=utc_timestamp(1, 18), precipitation=0.1)],
    )
    assert read_rain_windows() == [
        (utc_timestamp(1, 12), 5.0, 1, 1),
        (utc_timestamp(1, 15), 5.1, 2, 1),
        (utc_timestamp(1, 18), 0.1, 1, 0),
    ]
    deliver(
        monitors.start_rain_windows,
        [
            make_reading(
                date=utc_timestamp(1, 18),
                ingested_at=utc_timestamp(9),
                precipitation=None,
            )
        ],
    )
    assert read_rain_windows() == [
        (utc_timestamp(1, 12), 5.0, 1, 1),
        (utc_timestamp(1, 15), 5.0, 1, 1),
    ]


def test_multi_file_export_is_streamed_without_dropping_rows(
    spark, warehouse, tmp_path
):
    readings_df = make_df(
        spark, schemas.RAW_READINGS, make_daily_batch(2) + make_daily_batch(1)
    )
    readings_df.repartition(5).write.parquet(str(tmp_path / "weather_raw.parquet"))
    layers.start_gold(
        Export(spark, str(tmp_path)).stream("weather_raw"), warehouse
    ).awaitTermination()
    assert set(
        values(read_appended(warehouse, layers.STREAMED_GOLD), "day", "hours_of_data")
    ) == {
        (january_date(1), 16),
        (january_date(2), 24),
    }


def test_file_with_old_modification_time_is_not_skipped(
    spark, warehouse, deliver, tmp_path
):
    deliver(layers.start_silver, make_daily_batch(5))
    old_file = tmp_path / "landing" / "old.parquet"
    pq.write_table(
        make_df(spark, schemas.RAW_READINGS, make_daily_batch(1)).toArrow(), old_file
    )
    os.utime(old_file, (utc_timestamp(1).timestamp(),) * 2)
    deliver(layers.start_silver, [])
    assert read_appended(warehouse, layers.STREAMED_SILVER).count() == 96
