"""Explicit schemas, as ordered mappings from column name to SQL type. Schemas are never inferred from files."""

from collections.abc import Mapping

from skyledger.rules import MEASURES, SCALES

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for ``CREATE TABLE`` and Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def cast_expressions(schema: Schema) -> list[str]:
    """Return SQL expressions that cast each column in the schema to its declared type."""
    return [
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    ]


def select_fields(schema: Schema, *names: str) -> Schema:
    """Return a schema with only the named columns, in the order given."""
    return {name: schema[name] for name in names}


LOCATIONS = {
    "location_idx": "BIGINT",
    "city": "STRING",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}

# The response for one location: a time axis in epoch seconds (end exclusive) and one array per measure.
BLOCK = {
    "start_s": "BIGINT",
    "end_s": "BIGINT",
    "interval_s": "BIGINT",
    "hourly": f"STRUCT<{to_ddl(dict.fromkeys(MEASURES, 'ARRAY<DOUBLE>'))}>",
}

PAYLOADS = {
    "payload_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "location_idx": "BIGINT",
    "body": "STRING",
}

RECORDED_BLOCKS = {
    "block_id": "BIGINT",
    "location_idx": "BIGINT",
    "target_day": "DATE",
    "endpoint": "STRING",
    **BLOCK,
}

# Common schema for payloads and blocks. ``reason`` is the rejection reason, or null if the response can be loaded.
ANSWERS = {
    "answer_id": "BIGINT",
    "ingested_at": "TIMESTAMP",
    "target_day": "DATE",
    "endpoint": "STRING",
    "location_idx": "BIGINT",
    "city": "STRING",
    "reason": "STRING",
    **BLOCK,
    "body": "STRING",
}

# ``date`` is the reading's event timestamp; calendar date columns are named ``day``.
RAW_READINGS = {
    "id": "BIGINT",
    "ingested_at": "TIMESTAMP",
    "city": "STRING",
    "date": "TIMESTAMP",
    **dict.fromkeys(MEASURES, "DOUBLE"),
}

BRONZE = {**RAW_READINGS, "answer_id": "BIGINT", "ingest_day": "DATE"}

CLEANED_VALUES = {
    **dict.fromkeys(MEASURES, "DOUBLE"),
    "weather_code": "INT",
    "feels_hotter": "BOOLEAN",
    **{f"{name}_category": "STRING" for name in SCALES},
    "is_extreme_weather": "BOOLEAN",
}

SILVER = {
    "id": "BIGINT",
    "ingested_at": "TIMESTAMP",
    "transformed_at": "TIMESTAMP",
    "city": "STRING",
    "date": "TIMESTAMP",
    **CLEANED_VALUES,
    "day": "DATE",
    "ingest_day": "DATE",
}

CURRENT_READINGS = select_fields(
    SILVER, "city", "date", "id", "ingested_at", *CLEANED_VALUES, "day"
)

DAILY_SUMMARY = {
    "city": "STRING",
    "day": "DATE",
    "avg_temperature": "DOUBLE",
    "min_temperature": "DOUBLE",
    "max_temperature": "DOUBLE",
    "avg_apparent_temperature": "DOUBLE",
    "avg_humidity": "DOUBLE",
    "total_precipitation": "DOUBLE",
    "max_precipitation": "DOUBLE",
    "avg_wind_speed": "DOUBLE",
    "max_wind_gusts": "DOUBLE",
    "avg_cloud_cover": "DOUBLE",
    "max_uv_index": "DOUBLE",
    "avg_visibility": "DOUBLE",
    **{f"dominant_{name}_category": "STRING" for name in SCALES},
    "extreme_weather_hours": "BIGINT",
    "feels_hotter_hours": "BIGINT",
    "hours_of_data": "BIGINT",
}

GOLD = {**DAILY_SUMMARY, "loaded_at": "TIMESTAMP"}

CHECK_RESULT = {
    "stage": "STRING",
    "status": "STRING",
    "rows_checked": "BIGINT",
    "issues_found": "BIGINT",
    "details": "STRING",
}

# ``ingest_day`` identifies the checked batch and ``load_id`` the run; both are null for imported entries.
AUDIT_LOG = {
    "id": "BIGINT",
    "run_at": "TIMESTAMP",
    **CHECK_RESULT,
    "ingest_day": "DATE",
    "load_id": "STRING",
}
