"""Category labels and boolean flags for weather readings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, raise_error

from skyledger.rules import (
    EXTREME_CODES,
    FEELS_HOTTER_MARGIN,
    PLAUSIBLE_TEMPERATURE,
    Scale,
)


def truncate_weather_code(code: str, strict: bool = False) -> Column:
    """Truncate a weather code to an integer. Missing or overflowing values become null, or raise if ``strict``."""
    truncated = expr(f"try_cast(nanvl({code}, NULL) AS INT)")
    return (
        coalesce(truncated, raise_error("A reading has no usable weather code."))
        if strict
        else truncated
    )


def categorize(scale: Scale, label_missing: bool = True) -> Column:
    """Bucket the scale's measure into labels. Nulls get the top label if ``label_missing``, otherwise stay null."""
    cases = [("= 0", scale.exactly_zero)] if scale.exactly_zero else []
    cases += [(f"< {upper_bound}", label) for upper_bound, label in scale.bands]
    when_clauses = " ".join(
        f"WHEN {scale.measure} {condition} THEN '{label}'" for condition, label in cases
    )
    default_clause = (
        "ELSE" if label_missing else f"WHEN {scale.measure} IS NOT NULL THEN"
    )
    return expr(f"CASE {when_clauses} {default_clause} '{scale.top}' END")


def feels_hotter(apparent: str, measured: str) -> Column:
    """Check whether apparent temperature exceeds measured by more than the margin; false if either is null."""
    return expr(f"coalesce({apparent} > {measured} + {FEELS_HOTTER_MARGIN}, false)")


def is_extreme(code: str) -> Column:
    """Check whether an integer weather code indicates extreme weather; false if it is null."""
    return expr(f"coalesce({code} IN {EXTREME_CODES}, false)")


def is_plausible_temperature(temperature: str) -> Column:
    """Check whether a temperature is within the plausible range (inclusive); null if it is null or NaN."""
    return expr(f"nanvl({temperature}, NULL)").between(*PLAUSIBLE_TEMPERATURE)


def most_frequent(column: str, labels: Sequence[str]) -> Column:
    """Aggregate function: return the most frequent of ``labels``, breaking ties by list order.

    Unlike ``mode``, one counter per label keeps the aggregation buffer fixed-width, so it stays eligible for codegen.
    """
    count_exprs = {
        label: f"count(*) FILTER (WHERE {column} = '{label}')" for label in labels
    }
    when_clauses = " ".join(
        f"WHEN {count_expr} THEN '{label}'" for label, count_expr in count_exprs.items()
    )
    return expr(f"CASE greatest({', '.join(count_exprs.values())}) {when_clauses} END")
