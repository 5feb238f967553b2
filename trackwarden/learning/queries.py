"""Queries that train and apply the ML models on the catalogue in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from trackwarden.learning import predictions
from trackwarden.learning.clusters import cluster_by_audio_features
from trackwarden.learning.features import FEATURES
from trackwarden.models.dedup import TRACK_COLUMNS
from trackwarden.models.inputs import read_deduplicated_tracks


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's popularity from its audio features and return it alongside the actual score."""
    tracks = read_deduplicated_tracks(
        spark, data_dir, [*TRACK_COLUMNS, *FEATURES, "popularity_score"]
    )
    predicted = predictions.predict_popularity(tracks)
    return predicted.select(
        *TRACK_COLUMNS, "role", "popularity_score", "predicted_popularity"
    )


def impute_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each track's genre from its audio features. The original `genre` is returned unchanged."""
    tracks = read_deduplicated_tracks(
        spark, data_dir, [*TRACK_COLUMNS, *FEATURES, "genre"]
    )
    return predictions.predict_genre(tracks).select(
        *TRACK_COLUMNS, "role", "genre", "predicted_genre"
    )


def cluster_audio_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of seven audio profile clusters, with its squared distance to the centroid."""
    return cluster_by_audio_features(
        read_deduplicated_tracks(spark, data_dir, [*TRACK_COLUMNS, *FEATURES])
    ).drop(*FEATURES)
