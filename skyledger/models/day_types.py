"""Cluster days into weather types using k-means on each location's daily means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from skyledger.functions.sql import aliased_columns
from skyledger.functions.times import utc_day
from skyledger.models.features import with_features
from skyledger.operators.hourly import MEANS
from skyledger.operators.panels import FLAT_TOLERANCE
from skyledger.schema import MEASURE_COLUMNS
from skyledger.sources.scratch import materialize

NUM_DAY_TYPES = 6

# Accept a fit if no cluster is empty and at most this fraction of the variance is unexplained.
_GOOD_SHARE = 0.45
_MAX_STARTS = 4


def cluster_days(
    observations: DataFrame, num_clusters: int = NUM_DAY_TYPES
) -> DataFrame:
    """Return each location's UTC days that have all five means, with a ``day_type`` numbered coldest to warmest.

    The means are standardised first, so that no measure dominates because of its scale.
    """
    timestamped = observations.filter("observed_at IS NOT NULL")
    daily_means = timestamped.groupBy(
        "location_name", *aliased_columns(observed_day=utc_day("observed_at"))
    ).agg(*aliased_columns(**MEANS))
    days = materialize(daily_means.dropna(), "days")
    moments = days.agg(
        *aliased_columns(
            **{
                measure: f"array(avg({measure}), stddev_pop({measure}))"
                for measure in MEASURE_COLUMNS
            }
        )
    )
    stats = moments.collect()[0].asDict()
    non_constant = {
        name: (mean, stddev)
        for name, (mean, stddev) in stats.items()
        if stddev and stddev >= FLAT_TOLERANCE
    }
    if not non_constant:
        return days.selectExpr("*", "0 AS day_type")

    scaled = with_features(
        days,
        (
            f"({name} - {mean}D) / {stddev}D"
            for name, (mean, stddev) in non_constant.items()
        ),
    )
    model = _fit_kmeans(scaled.select("features"), num_clusters)
    centroids = model.clusterCenters()
    clusters_by_temp = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    day_type = f"int(array_position(array({', '.join(map(str, clusters_by_temp))}), prediction) - 1)"
    return model.transform(scaled).select(
        *days.columns, *aliased_columns(day_type=day_type)
    )


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the first acceptable fit, or the best of all restarts. Poor initialisation can yield a local optimum."""
    candidates = []
    for seed in range(_MAX_STARTS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.02).fit(features)
        sizes = model.summary.clusterSizes
        fit_cost = (
            not all(sizes),
            model.summary.trainingCost / (sum(sizes) * len(model.clusterCenters()[0])),
        )
        if fit_cost <= (False, _GOOD_SHARE):
            return model
        candidates.append((fit_cost, seed, model))
    return min(candidates)[2]
