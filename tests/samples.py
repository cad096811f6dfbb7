"""Test data builders and helpers. All cities, readings and API responses are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators.cleaning import clean, get_latest_readings, with_ingest_day
from skyledger.rules import MEASURES
from skyledger.session import unique_name
from skyledger.sources.warehouse import Warehouse

CITIES = ("Alba", "Brix")
MILD_WEATHER = {
    **dict.fromkeys(MEASURES, 0.0),
    "temperature_2m": 20.0,
    "apparent_temperature": 20.0,
    "wind_speed_10m": 5.0,
}
NAN = float("nan")

_ids = count(1)


def january_date(day: int) -> date:
    """Return the date for the given day of January 2024."""
    return date(2024, 1, day)


def utc_timestamp(day: int, hour: float = 0) -> datetime:
    """Return the UTC timestamp ``hour`` hours after the start of ``day``, where day 1 is 2024-01-01."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


NOW = utc_timestamp(31)


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling omitted columns with null."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column. Nulls sort last."""
    table = df.selectExpr(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def count_by_column(df: DataFrame, column: str) -> dict:
    """Return the row count for each distinct value of a column."""
    return dict(values(df.groupBy(column).count()))


def list_data_files(warehouse: Warehouse, *path_parts: str) -> set[Path]:
    """Return the Parquet files in a warehouse or one of its subdirectories, asserting that at least one exists."""
    files = set(
        Path(warehouse.folder(*path_parts).removeprefix("file:")).rglob("*.parquet")
    )
    assert files
    return files


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with fresh catalog table names to simulate a new session."""
    return Warehouse(warehouse.spark, warehouse.root, f"{unique_name('test')}_")


def make_locations_df(
    spark: SparkSession, city_coords: Mapping[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Build a locations DataFrame from city names and coordinates."""
    city_coords = (
        dict.fromkeys(CITIES, (1.0, 2.0)) if city_coords is None else city_coords
    )
    rows = [
        dict(zip(schemas.LOCATIONS, (idx, city, *coords)))
        for idx, (city, coords) in enumerate(city_coords.items())
    ]
    return make_df(spark, schemas.LOCATIONS, rows)


def make_reading(
    city: str | None = "Alba", date: datetime | None = utc_timestamp(1), **overrides
) -> dict:
    """Build a raw reading with a unique ID and mild weather defaults."""
    return {
        "id": next(_ids),
        "ingested_at": utc_timestamp(1),
        "city": city,
        "date": date,
        **MILD_WEATHER,
        **overrides,
    }


def make_daily_batch(
    day: int, cities: Iterable[str] = CITIES, **overrides
) -> list[dict]:
    """Build a full UTC day of hourly readings per city, ingested at the start of that day by default."""
    overrides = {"ingested_at": utc_timestamp(day), **overrides}
    return [
        make_reading(city, utc_timestamp(day, hour), **overrides)
        for city in cities
        for hour in range(24)
    ]


def make_bronze_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a bronze DataFrame from raw readings."""
    return with_ingest_day(make_df(spark, schemas.RAW_READINGS, rows))


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a silver DataFrame from raw readings."""
    return clean(make_bronze_df(spark, rows), NOW)


def make_current_readings_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Clean raw readings and keep the latest one for each city and timestamp."""
    return get_latest_readings(make_silver_df(spark, rows))


def make_response_block(
    day: int, steps: int = 24, interval_s: int = 3600, **measures
) -> dict:
    """Build a response block for one UTC day. Pass each measure as a constant float or a full array."""
    start_s = int(utc_timestamp(day).timestamp())
    hourly = {
        name: [value] * steps if isinstance(value, float) else value
        for name, value in (MILD_WEATHER | measures).items()
    }
    return {
        "start_s": start_s,
        "end_s": start_s + steps * interval_s,
        "interval_s": interval_s,
        "hourly": hourly,
    }


def make_payload(
    body: Mapping | str | None,
    fetched_at: datetime = utc_timestamp(1),
    location_idx: int = 0,
) -> dict:
    """Build a raw payload row with a unique ID."""
    body_text = json.dumps(body) if isinstance(body, Mapping) else body
    return {
        "payload_id": next(_ids),
        "fetched_at": fetched_at,
        "location_idx": location_idx,
        "body": body_text,
    }


def make_daily_payloads(day: int, hour: float = 0, **measures) -> list[dict]:
    """Build the payloads for one successful daily fetch."""
    return [
        make_payload(
            make_response_block(day, **measures), utc_timestamp(day, hour), idx
        )
        for idx in range(len(CITIES))
    ]


def make_recorded_block(
    day: int, location_idx: int = 0, endpoint: str = "archive", **overrides
) -> dict:
    """Build a valid recorded block with a unique ID, then apply ``overrides``."""
    request_key = {
        "location_idx": location_idx,
        "target_day": january_date(day),
        "endpoint": endpoint,
    }
    return {
        "block_id": next(_ids),
        **request_key,
        **make_response_block(day),
        **overrides,
    }


def make_archive_blocks(*days: int, **measures) -> list[dict]:
    """Build valid archive blocks for both cities on each of ``days``."""
    return [
        make_recorded_block(day, idx, **make_response_block(day, **measures))
        for day in days
        for idx in range(len(CITIES))
    ]
