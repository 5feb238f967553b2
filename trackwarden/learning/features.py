"""Audio feature preparation and train/test splitting."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackwarden.config import BOUNDS
from trackwarden.functions.ladders import case_when
from trackwarden.functions.sql import named_exprs

FEATURES = {
    "energy": BOUNDS["audio_feature"],
    "danceability": BOUNDS["audio_feature"],
    "instrumentalness": BOUNDS["audio_feature"],
    "tempo_bpm": BOUNDS["tempo"],
    "loudness_db": BOUNDS["loudness"],
}


def filter_valid_audio_features(tracks: DataFrame) -> DataFrame:
    """Keep tracks whose features are all non-null and within bounds."""
    return tracks.filter(
        " AND ".join(bounds.includes(name) for name, bounds in FEATURES.items())
    )


def with_train_test_split(tracks: DataFrame, has_label: str) -> DataFrame:
    """Add a `role` column with the value `unlabelled`, `test` or `train`.

    `track_key` is a hash, so splitting on its first hex digit gives an unbiased, deterministic 3/16 holdout.
    """
    role_rules = {
        f"({has_label}) IS NOT TRUE": "unlabelled",
        "left(track_key, 1) IN ('0', '1', '2')": "test",
    }
    return tracks.select("*", *named_exprs(role=case_when(role_rules, "train")))


def with_feature_vector(
    tracks: DataFrame, feature_cols: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Assemble `feature_cols` into the `features` vector column that MLlib expects."""
    feature_array = expr(
        f"array({', '.join(f'double({column})' for column in feature_cols)})"
    )
    return tracks.withColumn("features", array_to_vector(feature_array))
