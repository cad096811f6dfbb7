"""Small test exports with edge cases that the table schemas allow. All data is synthetic."""

import random
import unicodedata
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from skyledger.rules import MEASURES
from skyledger.sources.export import TABLES
from tests.samples import (
    NAN,
    make_response_block,
    utc_timestamp,
    make_df,
    make_payload,
    make_reading,
)

CITY_COORDINATES = {
    "Velmora": (4.0, 179.5),
    "Zurámbe": (4.5, -179.5),
    'O\'Hare, "East"/2': (4.5, -179.5),
    "\U0001f327 Rainy": (-89.0, 0.0),
    "Ｗide": (60.0, 10.0),
}
UNKNOWN_CITIES = ["", " velmora", unicodedata.normalize("NFD", "Zurámbe"), None]
BOUNDARY_VALUES = [
    None,
    NAN,
    0.0,
    -0.004,
    0.005,
    1.0,
    4.995,
    9.995,
    22.5,
    31.995,
    60.0,
    60.004,
    75.9,
    95.0,
    100.0,
    360.0,
    -999.0,
]


def write_export(
    spark: SparkSession, output_dir: Path, tables: Mapping[str, list[dict]]
) -> str:
    """Write each export table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_df(spark, schema, tables.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def with_out_of_range_dates(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Copy the tables and add readings and well-formed responses with out-of-range timestamps.

    One timestamp is in epoch milliseconds instead of seconds; the other is before year 1.
    """
    tables = {name: list(rows) for name, rows in tables.items()}
    storm_measures = {"precipitation": 6.0, "weather_code": 95.0}
    for block_id, start_s in enumerate(
        [int(utc_timestamp(30).timestamp()) * 1000, -(10**11)], start=10_000
    ):
        block = make_response_block(30, **storm_measures) | {
            "start_s": start_s,
            "end_s": start_s + 86_400,
        }
        tables["forecast_payloads"].append(make_payload(block, utc_timestamp(32)))
        request_key = {
            "location_idx": 0,
            "target_day": utc_timestamp(32).date(),
            "endpoint": "archive",
        }
        tables["hourly_blocks"].append({"block_id": block_id, **request_key, **block})
        event_time = pa.scalar(start_s * 1_000_000, pa.timestamp("us", "UTC"))
        tables["weather_raw"] += [
            make_reading(
                "Velmora", event_time, ingested_at=utc_timestamp(day), **storm_measures
            )
            for day in (30, 70)
        ]
    return tables


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a few days of data around a month boundary, with nulls, duplicates, irregular timestamps and boundary values."""
    rng = random.Random(seed)
    cities = [*CITY_COORDINATES, "Velmora", "Velmora", *UNKNOWN_CITIES]
    ingest_times = [
        utc_timestamp(30),
        utc_timestamp(30, 16) - timedelta(microseconds=1),
        utc_timestamp(30, 16),
        utc_timestamp(33, 1),
        utc_timestamp(34),
        utc_timestamp(70),
    ]

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_date():
        return utc_timestamp(rng.randint(29, 36)).date()

    def random_measure():
        return (
            rng.choice(BOUNDARY_VALUES)
            if rng.random() < 0.5
            else round(rng.uniform(-5, 40), 3)
        )

    def generate_raw_reading(row_idx):
        ingested_at = rng.choice(ingest_times)
        hours = rng.randrange(-6, 30) + rng.choice([0, 0, 0, 0, 0.25, 1e-9])
        event_time = min(ingested_at, utc_timestamp(34)).replace(
            hour=0, minute=0, second=0, microsecond=0
        ) + timedelta(hours=hours)
        city = rng.choice(cities[: 3 if ingested_at == ingest_times[3] else None])
        measures = {name: random_measure() for name in MEASURES}
        return {
            "id": -row_idx,
            "ingested_at": ingested_at,
            "city": city,
            "date": maybe_null(event_time),
            **measures,
        }

    def generate_response(day_of_year):
        steps = rng.choice([1, 24, 24, 27])
        measure_arrays = {
            name: [random_measure() for _ in range(steps)] for name in MEASURES
        }
        block = make_response_block(
            day_of_year, steps, rng.choice([3600, 3600, 900]), **measure_arrays
        )
        invalid_overrides = [
            {"start_s": None},
            {"interval_s": 0},
            {"hourly": None},
            {"end_s": block["end_s"] + 1},
        ]
        return block | rng.choice(
            [*invalid_overrides, {"end_s": block["end_s"] - 1}, *[{}] * 15]
        )

    def generate_payload(fetched_at):
        body = generate_response(fetched_at.timetuple().tm_yday)
        row = make_payload(body, fetched_at, rng.randrange(len(CITY_COORDINATES) + 1))
        body_json = row["body"].replace("NaN", "null")
        return row | {
            "body": rng.choice(
                [None, body_json[:-9], '{"error": true}', *[body_json] * 12]
            )
        }

    def generate_recorded_block(block_id):
        day_of_year = rng.choice([30, 32, 33, 35, 56, 57, 61])
        request_key = {
            "location_idx": rng.randrange(len(CITY_COORDINATES) + 1),
            "target_day": utc_timestamp(day_of_year).date(),
        }
        endpoint = rng.choice(["archive", "archive", "archive", "forecast", "Archive"])
        return {
            "block_id": block_id,
            **request_key,
            "endpoint": endpoint,
            **generate_response(day_of_year),
        }

    def generate_log_entry(entry_id):
        return {
            "id": entry_id,
            "run_at": utc_timestamp(31, rng.randrange(12, 20)),
            "stage": rng.choice(["row_count", "null_check", "", None]),
            "status": rng.choice(["PASS", "FAIL", "FAIL", "fail", None]),
            "issues_found": maybe_null(2**31 - 1),
            "details": maybe_null(f"entry {entry_id}"),
        }

    def generate_backfill_request(request_id):
        return {
            "request_id": request_id,
            "requested_at": utc_timestamp(35, rng.choice([15, 16])),
            "start_day": rng.choice([None, random_date()]),
            "end_day": rng.choice([None, random_date()]),
            "last_days": rng.choice([None, None, -1, 0, 1, 800]),
            "force_reload": rng.random() < 0.5,
            "skip_bronze": rng.random() < 0.5,
        }

    def generate_gold_key(row_id):
        day = rng.choice(
            [
                None,
                utc_timestamp(30).date(),
                utc_timestamp(33).date(),
                utc_timestamp(50).date(),
            ]
        )
        return {
            "id": row_id,
            "city": rng.choice(cities),
            "day": day,
            "loaded_at": rng.choice(ingest_times),
        }

    payloads = [
        generate_payload(fetched_at)
        for fetched_at in (
            utc_timestamp(32),
            utc_timestamp(32, 5),
            utc_timestamp(34, 2),
            utc_timestamp(71),
        )
        for _ in range(12)
    ]
    blocks = [generate_recorded_block(block_id) for block_id in range(90)]
    return {
        "locations": [
            {"location_idx": idx, "city": city, "latitude": lat, "longitude": lon}
            for idx, (city, (lat, lon)) in enumerate(CITY_COORDINATES.items())
        ],
        "weather_raw": [generate_raw_reading(row_idx) for row_idx in range(1500)],
        "forecast_payloads": payloads + payloads[::5],
        "hourly_blocks": blocks + blocks[::5],
        "silver_loads": [
            {
                "ingested_at": ingested_at,
                "transformed_at": utc_timestamp(40, rng.randrange(48)),
            }
            for ingested_at in (
                ingest_times[0],
                ingest_times[0],
                ingest_times[2],
                ingest_times[4],
                utc_timestamp(2),
            )
        ],
        "gold_keys": [generate_gold_key(row_id) for row_id in range(30)],
        "check_log": [generate_log_entry(entry_id) for entry_id in range(200)],
        "backfill_requests": [
            generate_backfill_request(request_id) for request_id in range(80)
        ],
        "city_selections": [
            {"selection_id": rng.randrange(12), "city": rng.choice(cities)}
            for _ in range(40)
        ],
    }
