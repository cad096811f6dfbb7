"""Key-based deduplication and joins that are resilient to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, struct

# The salt is the lowest five bits of a hash.
_MAX_SALT = 0b11111
# A lookup of names and dates with this many rows takes a few megabytes.
MAX_BROADCAST_ROWS = 100_000


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given sort order, with all its columns.

    Spark plans this filter as a window group limit before and after the shuffle, so each task emits at most one row
    per key, regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that ``df`` should be joined with a sort-merge join instead of a broadcast.

    Spark chooses broadcast joins based on input file size, which underestimates exploded arrays and highly
    compressible data such as readings.
    """
    return df.hint("merge")


def salt(spread_by: str) -> Column:
    """Hash ``spread_by`` into one of 32 salt values, to spread a skewed key over up to 32 tasks."""
    return F.hash(spread_by).bitwiseAND(_MAX_SALT)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key, salting the join key to mitigate skew.

    The lookup is replicated once per salt value, so it should be much smaller than ``df``.
    """
    salted = df.withColumn("_salt", salt(spread_by))
    replicated = lookup.withColumn("_salt", expr(f"explode(sequence(0, {_MAX_SALT}))"))
    return salted.join(force_shuffle_join(replicated), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join a narrow, materialized ``lookup``: broadcast up to ``MAX_BROADCAST_ROWS`` rows, otherwise salt."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(join_keys), "left")
    return salted_join(df, lookup, join_keys, spread_by, "left")


def anti_join(df: DataFrame, other: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, join_keys, "left_anti")


def flag_unmatched(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows with no null-safe key match in ``other``."""
    return (
        _null_safe_join(df, other, join_keys, "left")
        .withColumn(flag_col, isnull("_hash"))
        .drop("_hash", "_key")
    )


def _null_safe_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to the distinct keys of ``other``, comparing keys as structs so that nulls match.

    The hash is the first join key because Spark sorts integers much faster. It is type-dependent, so both sides are
    cast to their common wider types.
    """
    common_types = df.select(*join_keys).union(other.select(*join_keys)).dtypes
    cast_cols = [
        expr(f"CAST({name} AS {dtype}) AS {name}") for name, dtype in common_types
    ]
    key_struct = struct(*cast_cols)
    key_hash = F.hash(key_struct)
    distinct_keys = other.select(
        key_hash.alias("_hash"), key_struct.alias("_key")
    ).distinct()
    return df.join(
        distinct_keys, (key_hash == col("_hash")) & (key_struct == col("_key")), how
    )
