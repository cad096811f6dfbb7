"""Lookups against the table of tracked cities."""

from pyspark.sql import DataFrame

from skyledger.operators.keys import first_per_key


def attach_city(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``city`` by joining on ``location_idx``; it is null if the index is not in ``locations``."""
    return df.join(locations.select("location_idx", "city"), "location_idx", "left")


def get_listed_cities(locations: DataFrame) -> DataFrame:
    """Return the distinct names of the tracked cities."""
    return locations.select("city").distinct()


def get_city_coordinates(locations: DataFrame) -> DataFrame:
    """Return the coordinates of each tracked city, keeping the lowest ``location_idx`` for duplicate names."""
    return first_per_key(locations, ["city"], "location_idx").select(
        "city", "latitude", "longitude"
    )
