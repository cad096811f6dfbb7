"""Python date utilities, including dates that Spark supports but ``datetime.date`` cannot represent.

A single API response with millisecond timestamps can produce readings in the year 55969. These are stored like any
other readings, so every job must be able to list, compare and format their dates.
"""

from dataclasses import dataclass
from datetime import date
from functools import total_ordering

_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
# Length of the repeating Gregorian calendar cycle, in years and in days.
_CYCLE_YEARS, _CYCLE_DAYS = 400, 146_097


@total_ordering
@dataclass(frozen=True)
class OutOfRangeDate:
    """A date before year 1 or after year 9999, comparable with ``datetime.date``."""

    ordinal: int

    def toordinal(self) -> int:
        """Return the proleptic Gregorian ordinal, as ``date.toordinal`` does."""
        return self.ordinal

    def isoformat(self) -> str:
        """Return the date in ISO format with a signed year."""
        cycles, day_offset = divmod(self.ordinal - 1, _CYCLE_DAYS)
        equivalent_date = date.fromordinal(day_offset + 1)
        return f"{equivalent_date.year + cycles * _CYCLE_YEARS:+05d}-{equivalent_date:%m-%d}"

    def __lt__(self, other: "Day") -> bool:
        return self.ordinal < other.toordinal()

    def __str__(self) -> str:
        return self.isoformat()


Day = date | OutOfRangeDate


def to_epoch_day(day: Day) -> int:
    """Return the number of days since 1970-01-01, matching Spark's ``unix_date``."""
    return day.toordinal() - _EPOCH_ORDINAL


def from_epoch_day(number: int | None) -> Day | None:
    """Convert an epoch day to a date. Inverse of ``to_epoch_day``."""
    if number is None:
        return None
    ordinal = number + _EPOCH_ORDINAL
    return (
        date.fromordinal(ordinal)
        if 1 <= ordinal <= date.max.toordinal()
        else OutOfRangeDate(ordinal)
    )


def add_days(day: Day, num_days: int) -> Day:
    """Return the date ``num_days`` after ``day``."""
    return from_epoch_day(to_epoch_day(day) + num_days)


def parse_day(date_str: str) -> Day:
    """Parse an ISO date whose year may be signed and have any number of digits."""
    year, month, day = map(int, date_str.rsplit("-", 2))
    cycles, year_offset = divmod(year - 1, _CYCLE_YEARS)
    return add_days(date(year_offset + 1, month, day), cycles * _CYCLE_DAYS)
