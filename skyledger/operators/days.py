"""Date range and date partition helpers. Days have low cardinality: a few hundred per year at any table size."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    expr,
    sort_array,
    spark_partition_id,
    unix_date,
)

from skyledger.functions.calendar import Day, from_epoch_day
from skyledger.functions.times import day_literal

_SPINE_CHUNK_DAYS = 366

# Maximum number of files a task writes concurrently; beyond this it falls back to sorting the remaining rows.
MAX_OPEN_FILES = 64
# Below this row count, repeatedly opening small files costs more than shuffling their rows once.
MIN_ROWS_PER_FILE = 20_000


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The range starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def resolve(
        cls,
        today: date,
        start: date | None = None,
        end: date | None = None,
        last_days: int | None = None,
    ) -> "DayRange":
        """Build a range from ``start`` to ``end`` (default: yesterday), or of the ``last_days`` days before today."""
        if (start is None) == (last_days is None):
            raise ValueError("Give either a start day or a number of last days.")
        yesterday = today - timedelta(days=1)
        if last_days is not None:
            return cls(today - timedelta(days=last_days), yesterday)
        return cls(start, end or yesterday)

    def days(self) -> list[date]:
        """Return every day in the range in ascending order."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]


def create_days_df(
    spark: SparkSession, days: Iterable[Day], column: str = "day"
) -> DataFrame:
    """Create a single-column DataFrame of the given days."""
    literals = ", ".join(map(day_literal, days))
    return spark.sql(
        f"SELECT explode(CAST(array({literals}) AS ARRAY<DATE>)) AS {column}"
    )


def collect_days(df: DataFrame, column: str) -> list[Day]:
    """Collect the distinct non-null days of a column into a sorted list.

    Jobs materialize their days before writing: the list enables partition pruning and is unaffected by later
    changes to the source table.
    """
    return sorted(day for (day,) in collect_day_tuples(df, column) if day is not None)


def collect_day_tuples(df: DataFrame, *columns: str) -> set[tuple[Day | None, ...]]:
    """Collect distinct combinations of date columns, transferred as epoch days to support out-of-range dates."""
    return {
        tuple(map(from_epoch_day, row))
        for row in df.select(*map(unix_date, columns)).distinct().collect()
    }


def needs_repartition(df: DataFrame, column: str) -> bool:
    """Check whether one file per task and day would give small files or too many per task. Reads only ``column``."""
    rows_per_file = (
        df.select(spark_partition_id().alias("task"), column)
        .groupBy("task", column)
        .count()
    )
    num_files, num_tasks, num_rows = rows_per_file.agg(
        count("*"), count_distinct("task"), F.sum("count")
    ).first()
    return num_files > min(
        num_tasks * MAX_OPEN_FILES, (num_rows or 0) / MIN_ROWS_PER_FILE
    )


def repartition_if_needed(df: DataFrame, column: str) -> DataFrame:
    """Rebalance ``df`` for a write partitioned by day, shuffling only if the output would be fragmented."""
    return df.hint("rebalance", column) if needs_repartition(df, column) else df


def day_array(df: DataFrame, column: str) -> Column:
    """Return a column's distinct days as a sorted array, in a scalar subquery usable on any DataFrame."""
    return df.select(column).distinct().agg(sort_array(collect_list(column))).scalar()


def cross_join_days(df: DataFrame, days: DataFrame, column: str) -> DataFrame:
    """Cross join ``df`` with the distinct days in ``days[column]``, e.g. to list the cities expected per batch."""
    return df.withColumn(column, day_array(days, column)).withColumn(
        column, explode(column)
    )


def build_date_spine(ranges: DataFrame) -> DataFrame:
    """Explode each input row into one row per ``day`` from ``first_day`` to ``last_day``, dropping empty ranges.

    Ranges are first split into year-long chunks and repartitioned, so no single task expands a very long range.
    """
    chunk_starts = expr(
        f"sequence(unix_date(first_day), unix_date(last_day), {_SPINE_CHUNK_DAYS})"
    )
    chunk_days = expr(
        f"sequence(piece, least(piece + {_SPINE_CHUNK_DAYS - 1}, unix_date(last_day)))"
    )
    return (
        ranges.filter("first_day <= last_day")
        .withColumn("piece", explode(chunk_starts))
        .repartition(*ranges.columns, "piece")
        .withColumn("day", explode(chunk_days))
        .withColumn("day", date_from_unix_date("day"))
        .drop("piece")
    )
