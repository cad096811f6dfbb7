"""Test the models for holdout accuracy, temporal leakage and handling of empty training sets."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, max_by, when

from skyledger import schemas
from skyledger.models import climates, extremes, faults, rain, temperature
from skyledger.operators.answers import block_answers
from skyledger.operators.verification import archive_readings
from skyledger.queries import predictions
from skyledger.queries.definitions import load_sql
from skyledger.sources.export import Export
from tests.compare import assert_matches_sql, assert_same_rows, data_folder
from tests.samples import (
    utc_timestamp,
    make_daily_batch,
    make_current_readings_df,
    make_df,
    january_date,
    make_locations_df,
    make_reading,
    make_silver_df,
    values,
)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def export(spark):
    return Export(spark, data_folder("sf0.01"))


def get_verified_predictions(spark, folder, query, prediction_col, sql_name):
    """Return a model's output in pandas after checking all non-prediction columns against the reference SQL."""
    result_df = query(spark, folder)
    assert_matches_sql(result_df.drop(prediction_col), load_sql(sql_name), folder)
    pdf = result_df.toArrow().to_pandas()
    assert np.isfinite(pdf[prediction_col].astype(float)).all()
    return pdf


def make_mae_calculator(pdf, against):
    """Return a function that computes a column's mean absolute error relative to the `against` column."""
    return lambda column: (pdf[column] - pdf[against]).abs().mean()


def test_climate_clusters_are_compact_and_converged(spark, folder):
    pdf = get_verified_predictions(
        spark, folder, predictions.climate_clusters, "cluster", "city_profiles"
    )
    features = pdf[list(climates.PROFILE_MEASURES)] / pdf[
        list(climates.PROFILE_MEASURES)
    ].std(ddof=0)
    centroids = features.groupby(pdf["cluster"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(squared_distances.argmin(axis=1) == pdf["cluster"]) >= 0.98
    assert (
        squared_distances[pdf.index, pdf["cluster"]].sum()
        <= 0.65 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_next_day_temperature_beats_persistence_baseline(spark):
    query = predictions.next_day_temperature_model
    folder = data_folder("sf0.01")
    pdf = get_verified_predictions(
        spark, folder, query, "predicted_temperature", "next_day_outcomes"
    )
    mae = make_mae_calculator(pdf, against="actual_temperature")
    assert mae("predicted_temperature") <= 0.9 * mae("previous_temperature")


def test_rain_probability_beats_constant_baseline(spark, folder):
    pdf = get_verified_predictions(
        spark, folder, predictions.rain_ahead_model, "rain_probability", "rain_outcomes"
    )
    assert pdf["rain_probability"].between(0, 1).all()
    assert ((pdf["rain_probability"] - pdf["will_rain"]) ** 2).mean() <= 0.7 * pdf[
        "will_rain"
    ].var(ddof=0)


def test_extreme_flag_imputation_meets_f1_threshold(spark, folder):
    query = predictions.extreme_flag_imputation
    pdf = get_verified_predictions(
        spark, folder, query, "predicted_extreme", "extreme_outcomes"
    ).dropna()
    actual = pdf["actual_extreme"].astype(bool)
    predicted = pdf["predicted_extreme"]
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= 0.8


def test_bias_correction_reduces_mae_against_archive(spark, folder):
    query = predictions.forecast_bias_correction
    pdf = get_verified_predictions(
        spark, folder, query, "corrected_temperature", "temperatures_to_correct"
    ).dropna()
    mae = make_mae_calculator(pdf, against="archive_temperature")
    assert mae("corrected_temperature") <= 0.75 * mae("stored_temperature")


@pytest.mark.parametrize(
    ("model", "columns", "unaffected"),
    [
        (
            temperature.predict_next_day,
            ["city", "day", "predicted_temperature"],
            "day <= '2024-02-22'",
        ),
        (
            rain.predict_rain,
            ["city", "date", "rain_probability"],
            "date < TIMESTAMP '2024-02-21 16:00:00Z'",
        ),
    ],
)
def test_predictions_have_no_temporal_leakage(export, model, columns, unaffected):
    readings_df = perturbed_df = export.current()
    for measure in ("temperature_2m", "precipitation"):
        perturbed_df = perturbed_df.withColumn(
            measure, expr(f"if(day >= '2024-02-22', {measure} * 0.5 + 1, {measure})")
        )
    expected_df, actual_df = (
        model(df, predictions.CUTOFF).where(unaffected).select(*columns)
        for df in (readings_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_injected_faults_rank_first_for_their_day(export):
    # Synthetic faults that all pass the data quality checks.
    injected_faults = {
        ("Kestwick", date(2024, 1, 7)): ("temperature_2m", "temperature_2m * 1.8 + 32"),
        ("Orsavel", date(2024, 1, 22)): ("relative_humidity_2m", "70"),
        ("Wenovisune", date(2024, 1, 26)): ("wind_gusts_10m", "wind_gusts_10m / 3.6"),
        ("Bryiledholm", date(2024, 2, 2)): ("temperature_2m", "temperature_2m - 15"),
    }
    readings_df = export.current()
    for (city, day), (measure, fault_expr) in injected_faults.items():
        readings_df = readings_df.withColumn(
            measure,
            expr(f"if(city = '{city}' AND day = '{day}', {fault_expr}, {measure})"),
        )
    ranked_df = faults.rank_faulty_days(readings_df, export.locations())
    top_suspects_df = (
        ranked_df.where("suspect")
        .groupBy("day")
        .agg(max_by("city", "score").alias("city"))
    )
    assert set(injected_faults) <= set(values(top_suspects_df, "city", "day"))
    assert ranked_df.where("score > 5").count() < 40


def test_cities_with_swapped_feeds_rank_highest(export):
    swap_expr = "CASE city WHEN 'Kestwick' THEN 'Orsavel' WHEN 'Orsavel' THEN 'Kestwick' ELSE city END"
    readings_df = export.current().withColumn(
        "city", expr(f"if(day = '2024-01-22', {swap_expr}, city)")
    )
    ranked_df = faults.rank_faulty_days(readings_df, export.locations())
    assert values(ranked_df.where("day = '2024-01-22' AND score > 5"), "city") == [
        "Kestwick",
        "Orsavel",
    ]


def test_multi_city_fault_and_permanently_stuck_feed_are_fully_flagged(export):
    baseline_df = faults.rank_faulty_days(export.silver(), export.locations())
    always_stuck_city, *affected_cities = values(
        baseline_df.where("day = '2024-01-22'"), "city"
    )[:15]
    is_stuck = (col("city") == always_stuck_city) | (
        col("city").isin(affected_cities) & (col("day") == date(2024, 1, 22))
    )
    humidity = when(is_stuck, 70).otherwise(col("relative_humidity_2m"))
    ranked_df = faults.rank_faulty_days(
        export.silver().withColumn("relative_humidity_2m", humidity), export.locations()
    )
    assert ranked_df.count() == baseline_df.count() > 1500
    assert set(values(ranked_df.where(is_stuck), "suspect")) == {True}
    assert set(values(ranked_df.where("suspect AND lasting"), "city")) == {
        always_stuck_city
    }


def test_ranking_excludes_days_that_fail_quality_checks(spark, locations):
    rows = (
        make_daily_batch(1)
        + make_daily_batch(2)
        + [make_reading("Brix", utc_timestamp(1, 20))]
    )
    assert values(
        faults.rank_faulty_days(make_silver_df(spark, rows), locations), "city", "day"
    ) == [("Alba", january_date(2))]


def test_models_return_fallback_predictions_without_training_data(spark, locations):
    rows = (
        make_daily_batch(5)
        + make_daily_batch(6)
        + make_daily_batch(7, cloud_cover=None, weather_code=None)
    )
    readings_df = make_current_readings_df(spark, rows)
    cutoff = january_date(1)
    archive_df = archive_readings(
        block_answers(make_df(spark, schemas.RECORDED_BLOCKS, []), locations)
    )
    assert values(
        temperature.predict_next_day(readings_df, cutoff).where("city = 'Alba'")
    ) == [
        ("Alba", january_date(7), 20.0, 20.0, 20.0),
        ("Alba", january_date(8), None, 20.0, 20.0),
    ]
    corrected_df = temperature.correct_bias(readings_df, archive_df, locations, cutoff)
    assert set(values(corrected_df, "corrected_temperature")) == {20.0}
    assert set(values(rain.predict_rain(readings_df, cutoff), "rain_probability")) == {
        0.5
    }
    assert set(
        values(
            extremes.impute_extreme_flag(make_silver_df(spark, rows), cutoff),
            "predicted_extreme",
        )
    ) == {False}
    assert values(climates.cluster_climates(readings_df, locations), "cluster") == [
        0,
        0,
    ]
    assert set(values(faults.rank_faulty_days(readings_df, locations), "score")) == {
        0.0
    }


def test_models_handle_constant_training_data(spark):
    rows = [row for day in range(1, 9) for row in make_daily_batch(day)]
    readings_df = make_current_readings_df(spark, rows)
    cutoff = january_date(6)
    assert set(
        values(
            temperature.predict_next_day(readings_df, cutoff), "predicted_temperature"
        )
    ) == {20.0}
    assert set(values(rain.predict_rain(readings_df, cutoff), "rain_probability")) == {
        0.0
    }
    assert set(
        values(
            extremes.impute_extreme_flag(make_silver_df(spark, rows), cutoff),
            "predicted_extreme",
        )
    ) == {False}


def test_four_distinct_profiles_yield_four_clusters_despite_imbalance(spark):
    temperatures = {f"copy {i}": 20.0 for i in range(200)} | {
        "a": 20.01,
        "b": 20.02,
        "c": -40.0,
    }
    readings_df = make_current_readings_df(
        spark,
        [
            make_reading(city, temperature_2m=value)
            for city, value in temperatures.items()
        ],
    )
    locations_df = make_locations_df(spark, dict.fromkeys(temperatures, (0.0, 0.0)))
    assert set(
        values(climates.cluster_climates(readings_df, locations_df), "cluster")
    ) == {0, 1, 2, 3}
