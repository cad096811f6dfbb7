"""Feature vectors for MLlib."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_features(
    df: DataFrame, features: Iterable[str], fill_value: float = 0.0
) -> DataFrame:
    """Add a ``features`` vector from columns or SQL expressions, using ``fill_value`` for null or non-finite values."""
    features_sql = ", ".join(
        f"if(abs({feature}) < double('inf'), double({feature}), {fill_value}D)"
        for feature in features
    )
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))
