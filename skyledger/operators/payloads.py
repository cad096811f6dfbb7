"""Parsing of JSON responses from the weather API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    format_string,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)

from skyledger import schemas
from skyledger.operators.locations import attach_city
from skyledger.rules import MEASURES

_ENVELOPE_SCHEMA = f"items ARRAY<STRUCT<{schemas.to_ddl(schemas.BLOCK)}, error VARIANT>>, malformed STRING"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_bodies(df: DataFrame) -> DataFrame:
    """Parse each row's ``body``, adding its ``state`` and the block columns, which are null unless it is a block.

    A body is ``unreadable`` unless it is exactly one JSON object whose known fields match the schema,
    ``refused`` if its ``error`` field is true, and otherwise a ``block``. Malformed input never fails the job.
    """
    # ``from_json`` ignores content after the first value, so wrap the body in two sentinels. They hold its hash,
    # which the body cannot forge, so both parse in position only if the body is exactly one complete JSON value.
    sentinel = format_string('{"start_s":%d}', xxhash64("body"))
    wrapped_body = concat(
        lit('{"items":['), sentinel, lit(","), "body", lit(","), sentinel, lit("]}")
    )
    envelope = from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    sentinels_match = " AND ".join(
        f"get(items, {index}).start_s = xxhash64(body)" for index in (0, 2)
    )
    is_valid = expr(
        f"(malformed IS NULL AND size(items) = 3 AND {sentinels_match} AND get(items, 1) IS NOT NULL) IS TRUE"
    )
    is_error = expr("to_json(get(items, 1).error) = 'true'")
    block_cols = [
        expr(f"if(state = 'block', get(items, 1).{name}, NULL) AS {name}")
        for name in schemas.BLOCK
    ]
    return (
        df.select("*", _inline_struct(envelope))
        .withColumn(
            "state",
            when(~is_valid, "unreadable").when(is_error, "refused").otherwise("block"),
        )
        .select(*df.columns, _inline_struct(F.struct("state", *block_cols)))
    )


def _inline_struct(struct: Column) -> Column:
    """Expand a struct into columns. Unlike a projection, a generator is not re-evaluated in each downstream filter."""
    return inline(array(struct))


def read_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate landed payloads by ``payload_id``, add their city and parse their bodies."""
    return parse_bodies(attach_city(payloads.dropDuplicates(["payload_id"]), locations))


def describe_payloads(payloads: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise each payload: its state, time range and interval, and counts of non-null measures and values."""
    arrays_sql = f"array_compact(array({', '.join(f'hourly.{measure}' for measure in MEASURES)}))"
    return read_payloads(payloads, locations).selectExpr(
        "payload_id",
        "fetched_at",
        "location_idx",
        "city",
        "state",
        "start_s",
        "end_s",
        "interval_s",
        f"if(state = 'block', size({arrays_sql}), NULL) AS measures_found",
        f"if(state = 'block', CAST(size(array_compact(flatten({arrays_sql}))) AS BIGINT), NULL) AS values_found",
    )
