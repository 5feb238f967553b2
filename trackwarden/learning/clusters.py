"""K-means clustering of tracks into audio profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row

from trackwarden.functions.sql import named_exprs, literal, is_in
from trackwarden.learning.features import (
    FEATURES,
    filter_valid_audio_features,
    with_feature_vector,
)
from trackwarden.storage.scratch import materialize

_AXES = [f"standard_{name}" for name in FEATURES]
_POINT = f"array({', '.join(_AXES)})"


def cluster_by_audio_features(tracks: DataFrame, k: int = 7) -> DataFrame:
    """Cluster tracks with valid audio features, adding `cluster_no` and the `squared_distance` to the centroid.

    Features are standardised first so that tempo does not dominate the distance. All `k` clusters are non-empty
    if there are at least `k` distinct points.
    """
    tracks = materialize(filter_valid_audio_features(tracks))
    if tracks.isEmpty():
        return tracks.select("*", *named_exprs(cluster_no="0", squared_distance="0D"))

    features_df = with_feature_vector(_standardise_features(tracks), _AXES)
    model = KMeans(k=k, seed=1, tol=0.02, maxIter=50, predictionCol="cluster_no").fit(
        features_df
    )
    clustered = model.transform(features_df)
    clusters = _summarise_clusters(clustered)
    while len(clusters) < k and any(cluster.is_mixed for cluster in clusters):
        clustered = _reseed_empty_cluster(clustered, clusters, k)
        clusters = _summarise_clusters(clustered)
    return clustered.select(
        *tracks.columns,
        "cluster_no",
        *named_exprs(squared_distance=_squared_distance(clusters)),
    )


def _standardise_features(tracks: DataFrame) -> DataFrame:
    """Add each feature scaled to zero mean and unit variance. Constant features become 0."""
    stat_exprs = {
        name: f"struct(avg(double({name})), stddev_pop({name}), min({name}) < max({name}))"
        for name in FEATURES
    }
    stats = tracks.agg(*named_exprs(**stat_exprs)).collect()[0]
    scaled_exprs = {
        axis: (
            f"(double({name}) - {literal(mean)}) / {literal(stddev)}"
            if has_variance
            else "0D"
        )
        for axis, name, (mean, stddev, has_variance) in zip(
            _AXES, FEATURES, stats, strict=True
        )
    }
    return tracks.select("*", *named_exprs(**scaled_exprs))


def _summarise_clusters(df: DataFrame) -> list[Row]:
    """Collect each non-empty cluster's centroid (`mean`) and whether it has multiple distinct points (`is_mixed`)."""
    agg_exprs = named_exprs(
        mean=f"array({', '.join(f'avg({axis})' for axis in _AXES)})",
        is_mixed=" OR ".join(f"min({axis}) < max({axis})" for axis in _AXES),
    )
    return df.groupBy("cluster_no").agg(*agg_exprs).collect()


def _squared_distance(clusters: list[Row]) -> str:
    def build_distance_expr(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({axis} - {literal(mean)}, 2)"
            for axis, mean in zip(_AXES, centroid, strict=True)
        )

    cases = " ".join(
        f"WHEN {cluster.cluster_no} THEN {build_distance_expr(cluster.mean)}"
        for cluster in clusters
    )
    return f"CASE cluster_no {cases} END"


def _reseed_empty_cluster(df: DataFrame, clusters: list[Row], k: int) -> DataFrame:
    """Reassign the point farthest from its centroid to a cluster that k-means left empty."""
    empty_cluster_no = min(set(range(k)) - {cluster.cluster_no for cluster in clusters})
    candidates = df.filter(
        is_in(
            "cluster_no",
            [cluster.cluster_no for cluster in clusters if cluster.is_mixed],
        )
    )
    farthest = (
        candidates.agg(
            *named_exprs(point=f"max_by({_POINT}, {_squared_distance(clusters)})")
        )
        .collect()[0]
        .point
    )
    is_farthest = f"{_POINT} = array({', '.join(map(literal, farthest))})"
    return df.selectExpr(
        "* EXCEPT (cluster_no)",
        f"IF({is_farthest}, {empty_cluster_no}, cluster_no) AS cluster_no",
    )
