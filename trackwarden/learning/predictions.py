"""Models that impute missing catalogue values from audio features."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from trackwarden.config import BOUNDS
from trackwarden.functions.arrays import constant_array
from trackwarden.functions.sql import named_exprs, literal
from trackwarden.learning.features import (
    FEATURES,
    with_train_test_split,
    filter_valid_audio_features,
    with_feature_vector,
)
from trackwarden.operators.frames import create_broadcast_df
from trackwarden.storage.scratch import materialize


def predict_popularity(tracks: DataFrame) -> DataFrame:
    """Return tracks with valid audio features, adding `role` and `predicted_popularity`.

    Fits a ridge regression using the normal equations, which need a single pass over the training set.
    If the training set is empty, predicts the midpoint of the popularity range.
    """
    bounds = BOUNDS["popularity"]
    tracks = materialize(
        with_train_test_split(
            filter_valid_audio_features(tracks), bounds.includes("popularity_score")
        )
    )
    train = tracks.filter("role = 'train'")
    if train.isEmpty():
        return tracks.select(
            "*",
            *named_exprs(predicted_popularity=literal((bounds.low + bounds.high) / 2)),
        )

    model = LinearRegression(
        labelCol="popularity_score", regParam=0.01, solver="normal"
    ).fit(with_feature_vector(train))
    # Floating-point sums vary slightly with task completion order, so round the weights for reproducibility.
    weights = [
        literal(round(float(weight), 6))
        for weight in (model.intercept, *model.coefficients)
    ]
    prediction = " + ".join(
        f"{weight} * {name}"
        for weight, name in zip(weights, ["1", *FEATURES], strict=True)
    )
    return tracks.select(
        "*",
        *named_exprs(
            predicted_popularity=f"least({bounds.high}, greatest({bounds.low}, {prediction}))"
        ),
    )


def predict_genre(tracks: DataFrame, max_train_rows: int = 200_000) -> DataFrame:
    """Return tracks with valid audio features, adding `role` and `predicted_genre` (null without training data).

    Fits Gaussian naive Bayes, which needs only the mean and variance of each feature per genre, on the
    `max_train_rows` training rows with the lowest keys. Keys are hashes, so the sample is unbiased across genres.
    """
    tracks = materialize(
        with_train_test_split(filter_valid_audio_features(tracks), "genre != ''")
    )
    train = tracks.filter("role = 'train'").select("track_key", "genre", *FEATURES)
    sample = materialize(train.orderBy(*train.columns).limit(max_train_rows))
    genres = sorted(row.genre for row in sample.select("genre").distinct().collect())
    if not genres:
        return tracks.select("*", *named_exprs(predicted_genre="string(NULL)"))

    labelled = sample.join(
        create_broadcast_df(
            tracks.sparkSession, enumerate(genres), "label int, genre string"
        ),
        "genre",
    )
    model = NaiveBayes(
        modelType="gaussian", probabilityCol="", rawPredictionCol=""
    ).fit(with_feature_vector(labelled))
    prediction = named_exprs(
        predicted_genre=f"{constant_array(genres, 'STRING')}[int(prediction)]"
    )
    return model.transform(with_feature_vector(tracks)).select(
        *tracks.columns, *prediction
    )
