"""Convert API responses to bronze rows.

Daily payloads and history blocks are normalized to a common schema (``schemas.ANSWERS``) and validated. Each
response is either loaded in full or rejected with a reason, so one bad location never blocks the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.functions.exact import nan_to_null
from skyledger.functions.times import local_day, local_midnight
from skyledger.operators.cleaning import with_ingest_day
from skyledger.operators.keys import first_per_key
from skyledger.operators.locations import attach_city
from skyledger.operators.payloads import read_payloads
from skyledger.rules import MEASURES

# The largest epoch seconds value that fits in a 64-bit microsecond timestamp.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def _rejection_reason() -> Column:
    """Return the first validation failure of a response, or null if it is valid."""
    expected_size = "(try_subtract(end_s, start_s) - 1) div nullif(interval_s, 0) + 1"
    has_valid_axis = expr("(interval_s > 0 AND end_s > start_s) IS TRUE")
    has_all_measures = expr(
        " AND ".join(f"hourly.{measure} IS NOT NULL" for measure in MEASURES)
    )
    has_expected_size = expr(
        " AND ".join(
            f"size(hourly.{measure}) <=> {expected_size}" for measure in MEASURES
        )
    )
    return (
        when(expr("state <> 'block'"), col("state"))
        .when(isnull("city"), "unknown_location")
        .when(~has_valid_axis, "bad_axis")
        .when(~has_all_measures, "missing_measure")
        .when(~has_expected_size, "wrong_length")
        .when(
            expr(f"start_s < -{_MAX_EPOCH_SECONDS} OR end_s > {_MAX_EPOCH_SECONDS}"),
            "bad_axis",
        )
    )


def _with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason`` and keep the raw body only for rejected responses, which need manual review."""
    return (
        responses.withColumn("reason", _rejection_reason())
        .withColumn("body", expr("if(reason IS NULL, NULL, body)"))
        .selectExpr(*schemas.ANSWERS)
    )


def payload_answers(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Parse the daily feed into validated responses, using the fetch time as the ingestion time."""
    metadata_cols = {
        "answer_id": col("payload_id"),
        "ingested_at": col("fetched_at"),
        "target_day": local_day("fetched_at", offset_hours=0),
        "endpoint": lit("forecast"),
    }
    return _with_rejection_reason(
        read_payloads(payloads, locations).withColumns(metadata_cols)
    )


def decode_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate recorded blocks by ``block_id`` and align them with the parsed body schema."""
    return blocks.dropDuplicates(["block_id"]).selectExpr(
        "*", "'block' AS state", "CAST(NULL AS STRING) AS body"
    )


def parse_history_responses(responses: DataFrame) -> DataFrame:
    """Add ingestion metadata to history responses that already have a ``city`` column, and validate them.

    ``ingested_at`` is backdated to the start of the requested day, so bronze looks as if no run had been missed.
    """
    metadata_cols = {
        "answer_id": col("block_id"),
        "ingested_at": local_midnight("target_day"),
    }
    return _with_rejection_reason(responses.withColumns(metadata_cols))


def block_answers(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Convert all recorded blocks to validated responses, whether or not they were requested."""
    return parse_history_responses(attach_city(decode_blocks(blocks), locations))


def filter_accepted(responses: DataFrame) -> DataFrame:
    """Return the responses that passed validation."""
    return responses.filter("reason IS NULL")


def filter_rejected(responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation."""
    return responses.filter("reason IS NOT NULL")


def get_first_fetch_per_day(responses: DataFrame) -> DataFrame:
    """Filter to accepted responses, then keep those from the earliest fetch of each day."""
    accepted = filter_accepted(responses)
    first_fetches = accepted.groupBy(local_day("ingested_at")).agg(
        F.min("ingested_at").alias("ingested_at")
    )
    # Safe to broadcast at one row per calendar day; a shuffle join would send a whole fetch to one task.
    return accepted.join(broadcast(first_fetches), "ingested_at", "left_semi")


def to_readings(responses: DataFrame) -> DataFrame:
    """Explode accepted responses into one bronze row per time step, keeping ``target_day`` and ``endpoint``.

    ``id`` is a hash of the response id, ingestion time and reading time, so it is stable across reruns and retries.
    """
    zipped_measures = expr(
        f"arrays_zip({', '.join(f'hourly.{measure}' for measure in MEASURES)})"
    )
    passthrough_cols = ["answer_id", "ingested_at", "target_day", "endpoint", "city"]
    readings = (
        filter_accepted(responses)
        .select(
            *passthrough_cols,
            "start_s",
            "interval_s",
            posexplode(zipped_measures).alias("position", "step"),
        )
        .select(
            *passthrough_cols,
            expr("timestamp_seconds(start_s + position * interval_s) AS date"),
            *(nan_to_null(f"step.{measure}").alias(measure) for measure in MEASURES),
        )
    )
    return with_ingest_day(
        readings.withColumn("id", xxhash64("answer_id", "ingested_at", "date"))
    )


def deduplicate_by_latest_response(readings: DataFrame) -> DataFrame:
    """Deduplicate by city and timestamp, keeping the row with the highest ``answer_id``."""
    return first_per_key(readings, ["city", "date"], desc("answer_id"))


def union_feeds(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Union the daily and history feeds, tagging each row with its source in ``feed``."""
    return daily.withColumn("feed", lit("daily")).unionByName(
        history.withColumn("feed", lit("history"))
    )


def count_rows_per_location(
    daily: DataFrame, history: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count the rows each feed produces per listed city, plus a grand total row with a null city.

    The row count of an accepted response equals its array length, so no arrays of measures need to be exploded.
    """
    row_count = f"size(hourly.{MEASURES[0]})"
    response_counts = filter_accepted(union_feeds(daily, history)).selectExpr(
        "explode(array(city, NULL)) AS city",
        f"if(feed = 'daily', {row_count}, 0) AS payload_rows",
        f"if(feed = 'history', {row_count}, 0) AS block_rows",
    )
    report_keys = locations.select("city").union(
        locations.sparkSession.sql("SELECT NULL AS city")
    )
    return (
        response_counts.unionByName(
            report_keys.selectExpr("city", "0 AS payload_rows", "0 AS block_rows")
        )
        .groupBy("city")
        .agg(
            F.sum("payload_rows").alias("payload_rows"),
            F.sum("block_rows").alias("block_rows"),
        )
        .withColumn("total_rows", expr("payload_rows + block_rows"))
    )


def summarize_fetches(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count accepted rows and listed cities with no accepted response for each fetch, keyed by ``ingested_at``."""
    accepted_row_count = expr(f"sum(if(reason IS NULL, size(hourly.{MEASURES[0]}), 0))")
    listed_city_count = locations.agg(count_distinct("city")).scalar()
    return (
        responses.groupBy("ingested_at", "city")
        .agg(accepted_row_count.alias("rows"))
        .groupBy("ingested_at")
        .agg(
            F.sum("rows").alias("fetched_rows"), expr("count_if(rows > 0) AS answered")
        )
        .select(
            "ingested_at",
            "fetched_rows",
            (listed_city_count - col("answered")).alias("failed_cities"),
        )
    )
