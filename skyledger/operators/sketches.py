"""Approximate bronze statistics, computed from sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    xxhash64,
)

from skyledger.functions.exact import nan_to_null
from skyledger.operators.cleaning import filter_valid_keys
from skyledger.rules import SCALES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 buckets: at most 16 kB per sketch, and a standard error of 0.8 percent.
_HLL_LG_BUCKETS = 14

# Maximum items tracked per batch by approx_top_k. Bounds the count error at 0.2 percent of the batch size.
_TRACKED_CITIES = 1500


def measure_percentiles(bronze: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute approximate ``QUANTILES`` of each measure in ``SCALES``, per city and overall (null city).

    Each quantile is an observed value, with a rank error of at most 1 / ``accuracy``.
    """
    measures = [scale.measure for scale in SCALES.values()]
    summaries_sql = ", ".join(
        f"struct('{measure}' AS measure, count({measure}) AS value_count, "
        f"percentile_approx({measure}, array{tuple(QUANTILES.values())}, {accuracy}) AS quantiles)"
        for measure in measures
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        bronze.filter("city IS NOT NULL")
        .withColumns({measure: nan_to_null(measure) for measure in measures})
        .rollup("city")
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .select("city", inline("summaries"))
        .filter("value_count > 0")
        .selectExpr("city", "measure", "value_count", *quantile_exprs)
    )


def coverage_sketches(bronze: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of cities and readings for each ingest day.

    City names are hashed first because the sketch ignores empty strings.
    """
    return (
        filter_valid_keys(bronze)
        .groupBy("ingest_day")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("city"), _HLL_LG_BUCKETS).alias("cities"),
            hll_sketch_agg(xxhash64("city", "date"), _HLL_LG_BUCKETS).alias("readings"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row, distinct city and distinct reading counts per day, per month and overall."""
    period_expr = "stack(3, 'day', ingest_day, 'month', trunc(ingest_day, 'month'), 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("distinct_cities"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("distinct_readings"),
        )
    )


def find_heavy_hitter_cities(bronze: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Find cities with at least ``min_share`` of a daily batch, using a frequent-items sketch per task and batch.

    The threshold is 90 percent of ``min_share``. That margin exceeds the sketch error for shares of 2 percent or more.
    """
    threshold = 0.9 * min_share
    return (
        bronze.filter("city IS NOT NULL")
        .groupBy("ingest_day")
        .agg(
            count("*").alias("batch_rows"),
            expr(
                f"approx_top_k(city, {int(2 / threshold)}, {_TRACKED_CITIES}) AS frequent"
            ),
        )
        .selectExpr(
            "ingest_day", "inline(frequent) AS (city, estimated_rows)", "batch_rows"
        )
        .filter(col("estimated_rows") >= col("batch_rows") * threshold)
    )
