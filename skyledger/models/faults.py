"""Detect faulty feeds that pass all data quality checks, such as stuck sensors, unit changes and swapped locations."""

from collections.abc import Iterable
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    percentile_approx,
    when,
    zip_with,
)

from skyledger.functions.times import is_on_the_hour
from skyledger.operators.cleaning import get_latest_readings, filter_valid_keys
from skyledger.operators.keys import salt
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.quality import is_missing, is_out_of_range
from skyledger.operators.repeats import has_duplicates, micros_past_hour
from skyledger.rules import MEASURES, REQUIRED_COLUMNS, ROWS_PER_LOCATION
from skyledger.session import checkpoint

# Weather codes and wind directions have no meaningful mean; other signals cover them.
_AVERAGED_MEASURES = [
    measure
    for measure in MEASURES
    if measure not in ("weather_code", "wind_direction_10m")
]
_LONG_TAILED_MEASURES = ("precipitation", "rain", "wind_speed_10m", "wind_gusts_10m")
_VARYING_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "wind_direction_10m",
)


def _daily_mean_sql(measure: str) -> str:
    """Return SQL for a measure's daily mean, which is null when too many missing hours would bias it."""
    mean_sql = (
        f"ln(1 + abs(avg({measure})))"
        if measure in _LONG_TAILED_MEASURES
        else f"avg({measure})"
    )
    return f"if(count({measure}) >= 0.9 * count(*), {mean_sql}, NULL)"


# Signals computed per city and day: each measure's level, its variability, and inconsistencies between
# measures. WMO codes of 50 and above indicate precipitation.
SIGNALS = {
    **{f"{measure} level": _daily_mean_sql(measure) for measure in _AVERAGED_MEASURES},
    **{
        f"{measure} variation": f"ln(0.01 + stddev_pop({measure}))"
        for measure in _VARYING_MEASURES
    },
    "felt minus measured temperature": "avg(apparent_temperature - temperature_2m)",
    "gusts below the wind speed": "avg(int(wind_gusts_10m < wind_speed_10m))",
    "more rain than precipitation": "avg(int(rain > precipitation))",
    "code contradicts precipitation": "avg(int((weather_code >= 50) <> (precipitation > 0)))",
}
_SIGNAL_INDICES = range(len(SIGNALS))

# Spreads are estimated from these percentiles. Unlike the standard deviation, a percentile is not inflated by the
# faults being detected, as long as no fault affects more than the remaining fraction of days or cities.
_INLIER_DAY_FRACTION = 0.99
_INLIER_CITY_FRACTION = 0.9

# Fault-free days rarely score above this threshold.
ANOMALY_THRESHOLD = 5

# Lower bound on the spread, so signals that are almost always zero do not produce unbounded scores.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class _SignalBaseline:
    """Baseline statistics for a signal: spread, regression slope on the neighbour's deviation, and residual spread."""

    spread: float
    slope: float
    residual_spread: float

    def score(self, deviation: str, neighbour_deviation: str) -> str:
        """Return SQL for a deviation's z-score. When neighbours disagree, the one that deviates more is penalized.

        The neighbour may have the same fault, so it can explain at most half of the deviation.
        """
        raw_score = f"abs({deviation}) / {self.spread!r}D"
        residual_score = f"abs({deviation} - {self.slope!r}D * {neighbour_deviation}) / {self.residual_spread!r}D"
        adjusted_score = f"if(abs({deviation}) >= abs({neighbour_deviation}), {residual_score}, least({raw_score}, {residual_score}))"
        return f"round(greatest({adjusted_score}, {raw_score} / 2), 3)"


def rank_faulty_days(
    silver: DataFrame, locations: DataFrame, neighbour_km: float = 500
) -> DataFrame:
    """Rank listed cities' days by descending anomaly score, keeping only days with all 24 hours and no failed checks.

    Daily signals are compared with the city's medians, and those medians with the medians across all cities; the
    latter detects persistent faults. Real weather and climate affect nearby cities similarly, so a regression
    estimates the expected deviation from that of the nearest neighbour, if there is one within ``neighbour_km``.

    ``score`` is the largest unexplained deviation in standard deviations, and ``signal`` names its source. ``lasting``
    flags city-level rather than day-level deviations, and ``suspect`` flags scores above ``ANOMALY_THRESHOLD``.
    """
    daily_signals = checkpoint(_compute_daily_signals(silver))
    neighbour_in_range = when(
        col("distance_km") <= neighbour_km, col("neighbour")
    ).alias("neighbour")
    neighbours = checkpoint(
        nearest_neighbours(locations).select(
            "city", neighbour_in_range, salt("city").alias("salt")
        )
    )

    daily_deviations = daily_signals.select(
        "city", "day", _subtract_baselines("signals", "usual")
    )
    city_medians = checkpoint(daily_signals.select("city", "usual").distinct())
    (global_medians,) = city_medians.select(
        array(*(percentile_approx(col("usual")[i], 0.5) for i in _SIGNAL_INDICES))
    ).first()
    city_deviations = city_medians.select(
        "city", _subtract_baselines("usual", lit(global_medians).cast("array<double>"))
    )

    daily_scores = _score_deviations(
        daily_deviations, neighbours, ["day"], _INLIER_DAY_FRACTION
    ).withColumnRenamed("worst", "of_day")
    city_scores = _score_deviations(
        city_deviations, neighbours, [], _INLIER_CITY_FRACTION
    ).selectExpr("city", "worst AS of_city")
    return (
        daily_scores.join(city_scores, "city")
        .withColumn("worst", greatest("of_day", "of_city"))
        .selectExpr(
            "day",
            "city",
            "worst.*",
            f"worst.score > {ANOMALY_THRESHOLD} AS suspect",
            "of_city.score > of_day.score AS lasting",
            "neighbour",
        )
        .orderBy(desc("score"), "day", "city")
    )


def _compute_daily_signals(silver: DataFrame) -> DataFrame:
    """Compute ``signals`` and their per-city medians (``usual``) for each complete city-day that passes the checks."""
    is_invalid = greatest(*map(is_missing, REQUIRED_COLUMNS), is_out_of_range())
    ingest_groups = filter_valid_keys(silver).groupBy(
        "city", "day", "ingest_day", micros_past_hour()
    )
    failed_df = ingest_groups.agg(
        (has_duplicates() | bool_or(is_invalid)).alias("fails")
    ).filter("fails")
    medians_sql = ", ".join(
        f"median(signals[{i}]) OVER (PARTITION BY city)" for i in _SIGNAL_INDICES
    )
    return (
        get_latest_readings(silver)
        .filter(is_on_the_hour("date"))
        .groupBy("city", "day")
        .agg(
            count("*").alias("hours"),
            F.expr(f"array({', '.join(SIGNALS.values())}) AS signals"),
        )
        .filter(col("hours") == ROWS_PER_LOCATION)
        .join(failed_df.select("city", "day").distinct(), ["city", "day"], "left_anti")
        .selectExpr("city", "day", "signals", f"array({medians_sql}) AS usual")
    )


def _subtract_baselines(values: str, baselines: Column | str) -> Column:
    return zip_with(values, baselines, lambda value, baseline: value - baseline).alias(
        "own"
    )


def _score_deviations(
    deviations: DataFrame,
    neighbours: DataFrame,
    join_keys: list[str],
    inlier_fraction: float,
) -> DataFrame:
    """Compare each row's deviations with its neighbour's on ``join_keys`` and return the top signal as ``worst``.

    Many co-located cities can share one neighbour, so the join is salted to avoid skew: the neighbour's rows are
    replicated across those cities' salts.
    """
    neighbour_deviations = deviations.selectExpr(
        "city AS neighbour", *join_keys, "own AS theirs"
    )
    replicated_df = neighbour_deviations.join(
        neighbours.select("neighbour", "salt").distinct(), "neighbour"
    )
    joined_df = checkpoint(
        deviations.join(neighbours, "city").join(
            replicated_df, ["neighbour", "salt", *join_keys], "left"
        )
    )
    # Use a generator (explode) so the large expression is evaluated once, however many of its fields are read.
    worst_signal = explode(
        array(_worst_signal(_fit_baselines(joined_df, inlier_fraction)))
    )
    return joined_df.select(
        "city", *join_keys, "neighbour", worst_signal.alias("worst")
    )


def _fit_baselines(df: DataFrame, inlier_fraction: float) -> list[_SignalBaseline]:
    """Fit baselines for all signals in three aggregation passes, each returning one value per signal."""

    def collect_aggregates(agg_exprs: Iterable[str]) -> list[float]:
        return list(
            df.selectExpr(
                *(f"if(abs({expr}) < double('inf'), {expr}, 0)" for expr in agg_exprs)
            ).first()
        )

    def estimate_spreads(exprs: Iterable[str]) -> list[float]:
        quantiles = collect_aggregates(
            f"percentile_approx(abs({expr}), {inlier_fraction}, 2000)" for expr in exprs
        )
        return [
            max(quantile / NormalDist().inv_cdf((1 + inlier_fraction) / 2), _MIN_SPREAD)
            for quantile in quantiles
        ]

    spreads = estimate_spreads(f"own[{i}]" for i in _SIGNAL_INDICES)
    slopes = collect_aggregates(
        f"regr_slope(if(greatest(abs(own[{i}]), abs(theirs[{i}])) < {4 * spread!r}D, own[{i}], NULL), theirs[{i}])"
        for i, spread in enumerate(spreads)
    )
    residual_spreads = estimate_spreads(
        f"if(abs(theirs[{i}]) < {4 * spread!r}D, own[{i}] - {slope!r}D * theirs[{i}], NULL)"
        for i, (spread, slope) in enumerate(zip(spreads, slopes))
    )
    return list(map(_SignalBaseline, spreads, slopes, residual_spreads))


def _worst_signal(baselines: list[_SignalBaseline]) -> Column:
    score_exprs = (
        f"struct({baseline.score(f'own[{i}]', f'theirs[{i}]')} AS score, '{signal}' AS signal)"
        for i, (signal, baseline) in enumerate(zip(SIGNALS, baselines))
    )
    return F.expr(f"greatest({', '.join(score_exprs)})")
