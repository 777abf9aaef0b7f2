"""Station clustering based on the shape of each station's daily profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    array_sort,
    avg,
    col,
    collect_list,
    lit,
    size,
    sqrt,
    struct,
    transform,
    var_pop,
    zip_with,
)

from spokeflow.functions import clock
from spokeflow.models.readings import hourly_levels
from spokeflow.operators.rows import create_report_dataframe
from spokeflow.session import run_concurrently
from spokeflow.sinks.scratch import materialize
from spokeflow.sinks.store import Store
from spokeflow.sinks.table import Table

MEAN_PROFILES = Table("mean_profiles")

# K-means only finds a local optimum, so it is started from several seeds and the best fit is kept.
_SEEDS = range(4)
# Round means to this many decimals so that floating-point summation order cannot affect ties.
_DECIMALS = 10


def build_daily_profiles(status: DataFrame) -> DataFrame:
    """Return each station's `peak_hour` and its 24 hourly means as a centred, unit-norm `profile`.

    Normalization makes profiles comparable regardless of station size. Stations with a missing hour of
    the day or a constant profile are excluded.
    """
    hour = clock.hour_of_day(clock.to_local_time("snapshot_hour")).alias("hour")
    hourly_means = (
        hourly_levels(status)
        .groupBy("station_id", hour)
        .agg(F.round(avg("level"), _DECIMALS).alias("mean"))
    )
    raw_profiles = hourly_means.groupBy("station_id").agg(
        array_sort(collect_list(struct("hour", "mean")))["mean"].alias("means"),
        avg("mean").alias("centre"),
        sqrt(var_pop("mean") * 24).alias("length"),
    )
    return raw_profiles.filter(
        (size("means") == 24) & (array_min("means") < array_max("means"))
    ).select(
        "station_id",
        (array_position("means", array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("means", lambda mean: (mean - col("centre")) / col("length")).alias(
            "profile"
        ),
    )


def station_types(store: Store, status: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the profiles, store the centroids, and return each station's cluster and distance to its centroid."""
    profiles = materialize(build_daily_profiles(status))
    centroids = (
        [] if profiles.isEmpty() else _fit_best_centroids(profiles, num_clusters)
    )
    store.replace(
        MEAN_PROFILES,
        create_report_dataframe(
            store.spark,
            list(enumerate(centroids)),
            "cluster_id int, profile array<double>",
        ),
    )
    distances = transform(
        lit(centroids).cast("array<array<double>>"), _distance_from_profile
    )
    return profiles.withColumn("distances", distances).select(
        "station_id",
        "peak_hour",
        (array_position("distances", array_min("distances")) - 1)
        .cast("int")
        .alias("cluster_id"),
        array_min("distances").alias("distance"),
    )


def _fit_best_centroids(profiles: DataFrame, num_clusters: int) -> list[list[float]]:
    features = profiles.select(array_to_vector("profile").alias("features"))
    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, tol=1e-9, maxIter=200)
        for seed in _SEEDS
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centre.tolist() for centre in best_model.clusterCenters()),
        key=lambda centre: centre.index(max(centre)),
    )


def _distance_from_profile(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
