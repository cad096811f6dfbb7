"""Two-decimal arithmetic that is deterministic regardless of partitioning.

Cleaned measures have two decimal places, so they are summed as integer hundredths. These are stored as doubles:
integer addition is exact up to 2**53, and an extreme outlier cannot overflow and fail the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nan_to_null(column: str) -> Column:
    """Replace NaN with null, since Spark otherwise sorts NaN above every number."""
    return expr(f"nanvl({column}, NULL)")


def round2(column: str) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even and scaling back. NaN becomes null.

    Spark's ``round`` and ``bround`` use the decimal representation and differ near ties. Adding zero normalizes -0.0.
    """
    return expr(f"rint(nanvl({column}, NULL) * 100) / 100 + 0D")


def to_hundredths(column: str) -> Column:
    """Convert a two-decimal value to a whole number of hundredths."""
    return expr(f"rint({column} * 100)")


def exact_sum(column: str) -> Column:
    """Aggregate function: return the sum of two-decimal values, or 0 if there are none."""
    return expr(f"coalesce(sum(rint({column} * 100)), 0) / 100")


def exact_mean(column: str) -> Column:
    """Aggregate function: return the unrounded mean of two-decimal values, or null if there are none."""
    return expr(f"avg(rint({column} * 100)) / 100")


def rounded_mean(column: str) -> Column:
    """Aggregate function: return the mean of two-decimal values, rounded half to even to two decimals."""
    return expr(f"rint(avg(rint({column} * 100))) / 100 + 0D")
