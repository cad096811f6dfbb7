"""Date and hour helpers for warehouse local time. Epoch arithmetic makes them independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_micros, unix_micros

from skyledger.functions.calendar import Day, to_epoch_day
from skyledger.rules import UTC_OFFSET_HOURS

HOUR_S = 3600
DAY_S = 24 * HOUR_S
HOUR_US = HOUR_S * 1_000_000
_OFFSET_S = UTC_OFFSET_HOURS * HOUR_S


def utc_now() -> datetime:
    """Return the current UTC time. Each job calls this once and uses that timestamp for all of its writes."""
    return datetime.now(UTC)


def to_local_date(timestamp: datetime) -> date:
    """Convert a Python datetime to a date in the warehouse time zone."""
    return timestamp.astimezone(timezone(timedelta(hours=UTC_OFFSET_HOURS))).date()


def local_day(timestamp: str, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Return the date of a timestamp at a fixed UTC offset, which defaults to the warehouse offset."""
    local_seconds = f"unix_seconds({timestamp}) + {offset_hours * HOUR_S}"
    return expr(f"date_from_unix_date(CAST(floor(({local_seconds}) / {DAY_S}) AS INT))")


def local_midnight(day: str) -> Column:
    """Return the start timestamp of ``day`` in the warehouse time zone."""
    return expr(f"timestamp_seconds(unix_date({day}) * {DAY_S}L - {_OFFSET_S})")


def epoch_hour(timestamp: str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return expr(f"floor(unix_seconds({timestamp}) / {HOUR_S})")


def hour_start(hour: str) -> Column:
    """Return the start timestamp of an epoch hour."""
    return expr(f"timestamp_seconds(({hour}) * {HOUR_S})")


def hour_of_day(timestamp: str) -> Column:
    """Return the hour (0-23) of a timestamp in the warehouse time zone."""
    return pmod(epoch_hour(timestamp) + UTC_OFFSET_HOURS, 24).cast("int")


def is_on_the_hour(timestamp: str) -> Column:
    """Check whether a timestamp falls exactly on an hour boundary, at microsecond precision."""
    return unix_micros(timestamp) == epoch_hour(timestamp) * HOUR_US


def is_within_day(timestamp: str, day: Day) -> Column:
    """Check whether a timestamp falls on ``day`` in warehouse time. Literal bounds enable Parquet row group pruning."""
    start_us = (to_epoch_day(day) * DAY_S - _OFFSET_S) * 1_000_000
    bounds = max(start_us, -(2**63)), min(start_us + 24 * HOUR_US - 1, 2**63 - 1)
    return col(timestamp).between(*(timestamp_micros(lit(bound)) for bound in bounds))


def day_literal(day: Day | None) -> str:
    """Format a date as a SQL literal."""
    return "NULL" if day is None else f"DATE'{day.isoformat()}'"


def is_in_days(column: str, days: Iterable[Day]) -> Column:
    """Check whether a date column is in ``days``. Dates are inlined as literals to enable partition pruning."""
    literals = ", ".join(map(day_literal, sorted(days)))
    return expr(f"{column} IN ({literals})" if literals else "false")
