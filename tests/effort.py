"""Helpers for capturing Spark task metrics and generating enough synthetic readings to make them meaningful."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.operators.cleaning import with_ingest_day
from skyledger.session import unique_name
from skyledger.sources.export import TABLES, Export
from tests.samples import (
    MILD_WEATHER,
    utc_timestamp,
    make_daily_payloads,
    make_df,
    make_locations_df,
    make_archive_blocks,
)


@dataclass
class JobMetrics:
    """Total shuffle writes and the highest peak execution memory of any stage, summed over its tasks."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    memory_bytes: int = 0


@contextmanager
def capture_job_metrics(spark: SparkSession) -> Iterator[JobMetrics]:
    """Capture metrics for the jobs started in a ``with`` block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    tag = unique_name("effort")
    metrics = JobMetrics()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage_data.shuffleWriteRecords()
            metrics.shuffled_bytes += stage_data.shuffleWriteBytes()
            metrics.memory_bytes = max(
                metrics.memory_bytes, stage_data.peakExecutionMemory()
            )


def generate_readings(
    spark: SparkSession, days: int = 2, cities: int = 2000
) -> DataFrame:
    """Generate bronze mild-weather readings: one complete batch per day from 1 January, each in its own partition."""
    start_seconds = int(utc_timestamp(1).timestamp())
    rows_per_batch = cities * 24
    df = spark.range(0, days * rows_per_batch, 1, days).selectExpr(
        "id",
        f"timestamp_seconds({start_seconds} + id div {rows_per_batch} * 86400) AS ingested_at",
        f"'City ' || id div 24 % {cities} AS city",
        f"timestamp_seconds({start_seconds} + id div {rows_per_batch} * 86400 + id % 24 * 3600) AS date",
    )
    return with_ingest_day(
        df.withColumns({name: lit(value) for name, value in MILD_WEATHER.items()})
    )


def assert_history_is_not_shuffled(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> None:
    """Run a job on a large, already loaded history plus two small new days; assert that most rows are not shuffled."""
    export = Export(spark, data_dir)
    history_df = generate_readings(spark)
    loads_df = history_df.selectExpr(
        "ingested_at", "ingested_at AS transformed_at"
    ).distinct()
    base_tables = {
        "weather_raw": history_df,
        "silver_loads": loads_df,
        "locations": make_locations_df(spark),
    }
    new_rows = {
        "hourly_blocks": make_archive_blocks(5),
        "forecast_payloads": make_daily_payloads(7),
    }
    for name, schema in TABLES.items():
        export.write(
            name,
            (
                base_tables[name]
                if name in base_tables
                else make_df(spark, schema, new_rows.get(name, []))
            ),
        )
    with capture_job_metrics(spark) as metrics:
        assert not job(spark, data_dir).isEmpty()
    assert 0 < metrics.shuffled_rows < history_df.count() / 2
