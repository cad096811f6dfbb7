"""Data quality checks for bronze batches: row count, nulls, temperature range, city completeness and duplicates.

Metrics are aggregated per city and reading day, then per city, then per batch. They are mergeable at every level, so
all five checks run in a single pass over any number of batches, and metrics can be computed incrementally.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    pmod,
    size,
    sort_array,
    when,
)

from skyledger import schemas
from skyledger.functions.exact import nan_to_null
from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.times import HOUR_US, epoch_hour
from skyledger.operators.days import cross_join_days
from skyledger.rules import (
    MEASURES,
    PLAUSIBLE_TEMPERATURE,
    REQUIRED_COLUMNS,
    ROWS_PER_LOCATION,
)
from skyledger.session import checkpoint

STAGES = (
    "row_count",
    "null_check",
    "temperature_range",
    "city_completeness",
    "duplicate_check",
)
# These checks do not compare rows with each other, so they need no per-city metrics.
_ROW_LEVEL_STAGES = {"row_count", "null_check", "temperature_range"}

_COUNT_COLUMNS = (
    "rows_checked",
    "out_of_range",
    *(f"null_{column}" for column in REQUIRED_COLUMNS),
)
METRICS_KEY = {"ingest_day": "DATE", "city": "STRING", "series": "BIGINT"}
METRICS_SCHEMA = {
    **METRICS_KEY,
    "hours": "INT",
    **dict.fromkeys(_COUNT_COLUMNS, "BIGINT"),
}


def is_missing(column: str) -> Column:
    """Return whether a bronze value is null or, for a measure, NaN."""
    return isnull(nan_to_null(column) if column in MEASURES else column)


def is_out_of_range() -> Column:
    """Return whether a bronze temperature is implausible. Missing values pass, as the null check covers them."""
    return is_plausible_temperature("temperature_2m").eqNullSafe(False)


def compute_quality_metrics(bronze: DataFrame) -> DataFrame:
    """Count rows and violations per ``METRICS_KEY``, with a bitmask of the distinct timestamps in ``hours``.

    A ``series`` is the up to 24 timestamps of one UTC day that are whole hours apart, identified by the first. This
    detects duplicates exactly, to the microsecond, while shuffling an hourly feed as one row per city and day.
    """
    return (
        bronze.withColumn("hour", pmod(epoch_hour("date"), 24))
        .withColumn("series", expr(f"unix_micros(date) - hour * {HOUR_US}"))
        .groupBy(*METRICS_KEY)
        .agg(
            expr("bit_or(shiftleft(1, int(coalesce(hour, 0)))) AS hours"),
            *_count_aggregates(),
        )
    )


def merge_quality_metrics(metrics: DataFrame) -> DataFrame:
    """Merge a batch's partial metrics into one row per ``METRICS_KEY``."""
    return metrics.groupBy(*METRICS_KEY).agg(
        bit_or("hours").alias("hours"), *_sum_aggregates(_COUNT_COLUMNS)
    )


def check_batch(batch: DataFrame, locations: DataFrame) -> DataFrame:
    """Run all five checks on ``batch`` as a whole. Results are returned even if it is empty."""
    return _evaluate_checks(
        _aggregate_batch_metrics(
            compute_quality_metrics(batch), locations.select("city"), per_day=False
        ),
        STAGES,
    )


def check_days(
    bronze: DataFrame, locations: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Run the checks in ``stages`` for each ingest day, scanning ``bronze`` once."""
    if set(stages) <= _ROW_LEVEL_STAGES:
        batch_metrics = bronze.groupBy("ingest_day").agg(*_count_aggregates())
        return _evaluate_checks(
            batch_metrics.withColumn("locations", locations.agg(count("*")).scalar()),
            stages,
        )
    metrics = checkpoint(compute_quality_metrics(bronze))
    return check_metrics(metrics, metrics, locations, stages)


def check_metrics(
    metrics: DataFrame,
    days: DataFrame,
    locations: DataFrame,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Evaluate the checks for each ``ingest_day`` in ``days``, given the precomputed metrics for those days."""
    expected_cities = cross_join_days(locations.select("city"), days, "ingest_day")
    return _evaluate_checks(
        _aggregate_batch_metrics(metrics, expected_cities, per_day=True), stages
    )


def score_days(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise each ingest day: its row count, the number of checks passed, and the checks that failed."""
    return summarise_check_results(check_days(bronze, locations))


def summarise_check_results(results: DataFrame) -> DataFrame:
    """Aggregate each ingest day's five check results into one row."""
    failed_stages = collect_set(when(expr("status = 'FAIL'"), col("stage")))
    return (
        results.groupBy("ingest_day", "rows_checked")
        .agg(array_intersect(lit(list(STAGES)), failed_stages).alias("failed"))
        .selectExpr(
            "ingest_day",
            "rows_checked",
            f"{len(STAGES)} - size(failed) AS checks_passed",
            "size(failed) = 0 AS all_passed",
            "array_join(failed, ',') AS failed_stages",
        )
    )


def _count_aggregates() -> list[Column]:
    """Build the aggregate expressions for ``_COUNT_COLUMNS``."""
    null_counts = (
        count_if(is_missing(column)).alias(f"null_{column}")
        for column in REQUIRED_COLUMNS
    )
    return [
        count("*").alias("rows_checked"),
        count_if(is_out_of_range()).alias("out_of_range"),
        *null_counts,
    ]


def _sum_aggregates(columns: Sequence[str]) -> list[Column]:
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def _aggregate_batch_metrics(
    metrics: DataFrame, expected_cities: DataFrame, per_day: bool
) -> DataFrame:
    """Roll up metrics per batch. Expected cities are unioned in as empty rows, so missing cities sum to zero."""
    batch_keys = ["ingest_day"] if per_day else []
    aggregates = _sum_aggregates([*_COUNT_COLUMNS, "distinct_readings", "locations"])
    if not per_day:
        aggregates.append(F.max("ingest_day").alias("ingest_day"))
    is_absent = expr("rows_checked = 0")
    return (
        metrics.withColumn("distinct_readings", bit_count("hours"))
        .unionByName(
            expected_cities.withColumn("locations", lit(1)), allowMissingColumns=True
        )
        .groupBy(*batch_keys, "city")
        .agg(*aggregates)
        .groupBy(*batch_keys)
        .agg(
            *aggregates,
            count_if(is_absent).alias("absent_cities"),
            # The audit message lists every missing city. Spark prunes this column when the message is not selected.
            sort_array(collect_list(when(is_absent, col("city")))).alias(
                "absent_names"
            ),
        )
    )


class _Check(NamedTuple):
    """A quality check, defined as column expressions over batch metrics."""

    issues: Column
    pass_message: Column | str
    fail_message: Column


def _build_checks() -> dict[str, _Check]:
    """Build the check for each of the ``STAGES``, with the messages that audit log consumers expect."""
    low, high = PLAUSIBLE_TEMPERATURE
    expected_rows = col("locations") * ROWS_PER_LOCATION
    row_count_message = format_string(
        "Expected %s rows, got %s", expected_rows, "rows_checked"
    )
    null_counts = array_compact(array(*map(_null_count_text, REQUIRED_COLUMNS)))
    duplicate_count = expr("rows_checked - distinct_readings")
    return {
        "row_count": _Check(
            expected_rows != col("rows_checked"), row_count_message, row_count_message
        ),
        "null_check": _Check(
            size(null_counts),
            "No nulls found",
            format_string("Nulls found: {%s}", array_join(null_counts, ", ")),
        ),
        "temperature_range": _Check(
            col("out_of_range"),
            "All temperatures in range",
            format_string(f"%s rows outside {low} to {high}°C", "out_of_range"),
        ),
        "city_completeness": _Check(
            col("absent_cities"),
            "All cities present",
            format_string("Missing cities: {'%s'}", array_join("absent_names", "', '")),
        ),
        "duplicate_check": _Check(
            duplicate_count,
            "No duplicates found",
            format_string("%s duplicate rows found", duplicate_count),
        ),
    }


def _evaluate_checks(batch_metrics: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Return one result per batch and stage. Columns are built separately so Spark can prune unused messages."""
    checks = _build_checks()

    def select_by_stage(get_expr: Callable[[_Check], Column | str]) -> Column:
        return coalesce(
            *(
                when(expr(f"stage = '{stage}'"), get_expr(checks[stage]))
                for stage in stages
            )
        )

    passed = expr("issues_found = 0")
    details = select_by_stage(
        lambda check: when(passed, check.pass_message).otherwise(check.fail_message)
    )
    return (
        batch_metrics.withColumn("stage", explode(lit(list(stages))))
        .withColumn(
            "issues_found", select_by_stage(lambda check: check.issues.cast("bigint"))
        )
        .withColumns(
            {"status": when(passed, "PASS").otherwise("FAIL"), "details": details}
        )
        .select("ingest_day", *schemas.CHECK_RESULT)
    )


def _null_count_text(column: str) -> Column:
    return when(
        expr(f"null_{column} > 0"), format_string(f"'{column}': %s", f"null_{column}")
    )
