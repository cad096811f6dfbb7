"""Tests for partitioning training data across tasks."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import expr, spark_partition_id

from skyledger.models import extremes
from skyledger.operators.cleaning import clean
from tests.effort import generate_readings
from tests.samples import NOW, count_by_column, january_date


def test_large_batch_trains_on_all_rows_across_multiple_partitions(spark, monkeypatch):
    original_fit = DecisionTreeRegressor.fit
    partition_row_counts = []

    def count_rows_and_fit(estimator, training_df):
        partition_row_counts.extend(
            count_by_column(
                training_df.select(spark_partition_id().alias("task")), "task"
            ).values()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", count_rows_and_fit)
    storm_columns = {
        "weather_code": expr("if(id % 8 = 0, 95D, 0D)"),
        "wind_gusts_10m": expr("if(id % 8 = 0, 90D, 5D)"),
    }
    silver_df = clean(
        generate_readings(spark, cities=25_000).withColumns(storm_columns), NOW
    )
    assert count_by_column(
        extremes.impute_extreme_flag(silver_df, january_date(2)), "predicted_extreme"
    ) == {True: 75_000, False: 525_000}
    assert sum(partition_row_counts) == 600_000
    assert max(partition_row_counts) < 250_000
