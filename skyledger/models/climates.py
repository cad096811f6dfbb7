"""Cluster cities by climate."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stddev_pop

from skyledger.functions.exact import exact_mean
from skyledger.functions.labels import is_plausible_temperature
from skyledger.models.features import with_features
from skyledger.session import cached, checkpoint

PROFILE_MEASURES = {
    "avg_temperature": "temperature_2m",
    "avg_humidity": "relative_humidity_2m",
    "avg_precipitation": "precipitation",
    "avg_wind_speed": "wind_speed_10m",
}


def city_profiles(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Average ``PROFILE_MEASURES`` over each listed city's plausible readings, dropping cities with any null mean."""
    return (
        readings.filter(is_plausible_temperature("temperature_2m"))
        .groupBy("city")
        .agg(
            *(
                exact_mean(measure).alias(name)
                for name, measure in PROFILE_MEASURES.items()
            )
        )
        .dropna()
        .join(locations, "city", "left_semi")
    )


def cluster_climates(
    readings: DataFrame, locations: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each city's profile and ``cluster``, using k-means on profiles scaled to unit standard deviation.

    K-means can converge to a poor local optimum, so it runs with several seeds and the lowest-cost model is used.
    """
    profiles = checkpoint(city_profiles(readings, locations))
    stddevs = (
        profiles.agg(*(stddev_pop(name).alias(name) for name in PROFILE_MEASURES))
        .first()
        .asDict()
    )
    scaled_features = [
        f"{name} / {stddev!r}D" for name, stddev in stddevs.items() if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", lit(0))
    with cached(with_features(profiles, scaled_features)) as features_df:
        k_means = KMeans(
            k=num_clusters, predictionCol="cluster", initSteps=4, maxIter=100, tol=1e-4
        )
        models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
