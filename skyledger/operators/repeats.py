"""Separation of unique readings from duplicate candidates, without shuffling the readings themselves.

A *series* is a city's up to 24 timestamps of one day that are whole hours apart. It has duplicates if it has more rows
than distinct hours, which a row count and an hour bitmask detect exactly. These series are hashed into a fixed-size
bitmap, which is broadcast. A hash collision only causes a false positive: the series is checked unnecessarily.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    count,
    lit,
    pmod,
    shiftright,
    unix_micros,
    xxhash64,
)

from skyledger.functions.times import HOUR_US, hour_of_day, local_day
from skyledger.operators.keys import force_shuffle_join

# Maximum number of 64-bit words (one per row) in the bitmap, regardless of table size.
_WORDS = 1 << 19


def micros_past_hour() -> Column:
    """Return a reading's offset from the hour in microseconds, which distinguishes series within a day."""
    return pmod(unix_micros("date"), lit(HOUR_US))


def has_duplicates() -> Column:
    """Return an aggregate expression that is true if a series has more rows than distinct timestamps."""
    return count("*") > bit_count(bit_or(_hour_bit()))


def split_duplicate_candidates(
    readings: DataFrame, *scope: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``readings`` into rows known to be unique by city, timestamp and ``scope``, and duplicate candidates.

    Nulls compare equal. The candidates include every copy of a duplicated reading, plus some false positives.
    """
    series_hash = xxhash64(
        *scope, "city", local_day("date", offset_hours=0), micros_past_hour()
    )
    word_index = pmod(shiftright("_series", 6), lit(_WORDS))
    bit_mask = _bit(pmod("_series", lit(64)))
    hashed = readings.withColumn("_series", series_hash)
    series_with_duplicates = (
        hashed.groupBy("_series")
        .agg(has_duplicates().alias("repeats"))
        .filter("repeats")
    )
    bitmap = series_with_duplicates.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = hashed.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_unique = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) == 0
    return joined.filter(is_unique).select(*readings.columns), joined.filter(
        ~is_unique
    ).select(*readings.columns)


def find_new_readings(readings: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``readings`` whose city and timestamp are not in ``existing``. Null keys never match.

    Existing readings are shuffled as one row per series, regardless of how many duplicates they contain.
    """
    series_keys = {
        "_day": local_day("date", offset_hours=0),
        "_past": micros_past_hour(),
    }
    hour_masks = (
        existing.withColumns(series_keys)
        .groupBy("city", *series_keys)
        .agg(bit_or(_hour_bit()).alias("_hours"))
    )
    joined = readings.withColumns(series_keys).join(
        force_shuffle_join(hour_masks), ["city", *series_keys], "left"
    )
    return joined.filter(
        coalesce("_hours", lit(0)).bitwiseAND(_hour_bit()) == 0
    ).select(*readings.columns)


def _hour_bit() -> Column:
    return _bit(coalesce(hour_of_day("date"), lit(0)))


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
