"""Failure rates and incidents from the audit log."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, trunc, when

from skyledger.functions.times import local_day


def _filter_completed(audit_log: DataFrame) -> DataFrame:
    """Keep entries with a non-null stage and a PASS or FAIL status, and add a boolean ``failed`` column."""
    entries = audit_log.filter("stage IS NOT NULL AND status IN ('PASS', 'FAIL')")
    return entries.withColumn("failed", expr("status = 'FAIL'"))


def compute_failure_rates(audit_log: DataFrame) -> DataFrame:
    """Compute run and failure counts, failure rate, total issues and the latest failure per check and month."""
    return (
        _filter_completed(audit_log)
        .groupBy("stage", trunc(local_day("run_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("entries"),
            count_if("failed").alias("failures"),
            expr("count_if(failed) / count(*) AS failure_rate"),
            expr("coalesce(sum(issues_found), 0) AS total_issues"),
            expr("max(run_at) FILTER (WHERE failed) AS last_failed_at"),
            expr(
                "max_by(details, struct(run_at, id)) FILTER (WHERE failed) AS last_details"
            ),
        )
    )


def find_failure_streaks(
    audit_log: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Find each check's streaks of consecutive failures and when it recovered from them.

    There are only five checks, so a window partitioned by check would put a fifth of the log in one task. Instead,
    the log is range-partitioned into ``num_partitions`` equal partitions (chosen by Spark by default) and streaks
    are found within each. Only a partition's first and last segments can cross its boundaries, so only those are
    merged per check.
    """
    keys = ["stage", "run_at", "id"]
    entries = _filter_completed(audit_log).select(*keys, "failed")
    ranged = (
        entries.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else entries.repartitionByRange(*keys)
    )
    entry_segments = ranged.selectExpr(
        "stage",
        "spark_partition_id() AS slice",
        "struct(run_at, id) AS first",
        "if(failed, run_at, NULL) AS last_failed_at",
        "bigint(failed) AS failures",
        "if(failed, NULL, run_at) AS recovered_at",
    )
    segments = _merge_up_to_recovery(entry_segments)
    is_boundary = expr("passes_before = 0 OR recovered_at IS NULL")
    streaks = _merge_up_to_recovery(
        segments.withColumn("slice", when(~is_boundary, col("slice")))
    )
    return streaks.filter("failures > 0").selectExpr(
        "stage",
        "first.id AS first_id",
        "first.run_at AS started_at",
        "last_failed_at",
        "failures",
        "recovered_at",
    )


def _merge_up_to_recovery(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments per ``stage`` and ``slice``, up to and including the next that ends in a pass."""
    return (
        segments.withColumn(
            "passes_before",
            _count_prior_passes(Window.partitionBy("stage", "slice").orderBy("first")),
        )
        .groupBy("stage", "slice", "passes_before")
        .agg(
            F.min("first").alias("first"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def _count_prior_passes(window: WindowSpec) -> Column:
    return count("recovered_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
