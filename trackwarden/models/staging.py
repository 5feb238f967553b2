"""Staging layer: the single place where raw values are trimmed and cast and surrogate keys are generated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackwarden.config import Run
from trackwarden.functions.ladders import label_by_threshold, below
from trackwarden.functions.sql import named_exprs
from trackwarden.functions.text import extract_month, surrogate_key, extract_year

STAGED_VIEW = "stage_tracks"

# Staged columns computed from the raw row. Numbers that are NaN or overflow the target type become null.
_RAW_COLUMN_MAPPING = {
    "track_key": surrogate_key("track_name", "artist_name", "album_name"),
    "source_id": "track_id",
    "track_name": "trim(track_name)",
    "artists": "trim(artist_name)",
    "album_name": "trim(album_name)",
    "genre": "trim(genre)",
    "country": "trim(country)",
    "record_label": "trim(label)",
    "release_date_raw": "release_date",
    "energy": "try_cast(energy AS DECIMAL(5, 4))",
    "danceability": "try_cast(danceability AS DECIMAL(5, 4))",
    "instrumentalness": "try_cast(instrumentalness AS DECIMAL(5, 4))",
    "tempo_bpm": "try_cast(tempo AS DECIMAL(6, 2))",
    "loudness_db": "try_cast(loudness AS DECIMAL(6, 2))",
    "popularity_score": "try_cast(rint(popularity) AS INT)",
    "streaming_counts": "stream_count",
    "tempo_category": below(
        "tempo", {80: "Slow", 120: "Moderate", 160: "Fast"}, "Very Fast"
    ),
    "energy_category": below(
        "energy", {0.33: "Low Energy", 0.66: "Medium Energy"}, "High Energy"
    ),
    "loaded_at": "loaded_at",
}

# Suppliers do not provide valence, so the mean of energy and danceability is used as a proxy.
_MOOD = "CAST((energy + danceability) * 0.5 AS DECIMAL(5, 4))"

# Columns derived from other staged columns: name -> (SQL expression, column dependencies).
DERIVED_COLUMNS = {
    "release_year": (extract_year("release_date_raw"), ["release_date_raw"]),
    "release_month": (extract_month("release_date_raw"), ["release_date_raw"]),
    "valence": (_MOOD, ["energy", "danceability"]),
    "mood_score": (_MOOD, ["energy", "danceability"]),
    "popularity_tier": (
        label_by_threshold(
            "popularity_score",
            {80: "Very Popular", 60: "Popular", 40: "Moderate", 20: "Low"},
            "Very Low",
        ),
        ["popularity_score"],
    ),
}

STAGED_COLUMNS = """
    track_key source_id track_name artists album_name genre country record_label
    release_date_raw release_year release_month energy danceability instrumentalness valence mood_score
    tempo_bpm loudness_db popularity_score streaming_counts popularity_tier tempo_category energy_category
    loaded_at
""".split()


def stage(raw: DataFrame, passthrough_columns: Sequence[str] = ()) -> DataFrame:
    """Clean and cast raw rows with a non-null track name, retaining `passthrough_columns` unchanged."""
    typed_df = raw.filter("track_name IS NOT NULL").select(
        *named_exprs(**_RAW_COLUMN_MAPPING), *passthrough_columns
    )
    return select_staged(typed_df, [*STAGED_COLUMNS, *passthrough_columns])


def select_staged(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select staged columns by name, computing any derived columns."""
    return df.selectExpr(
        *(
            f"{DERIVED_COLUMNS[name][0]} AS {name}" if name in DERIVED_COLUMNS else name
            for name in columns
        )
    )


def register_staged_view(raw: DataFrame, run: Run) -> DataFrame:
    """Register the staged tracks, with run metadata, as the temporary view `stage_tracks`."""
    staged_df = run.stamp(stage(raw))
    staged_df.createOrReplaceTempView(STAGED_VIEW)
    return staged_df
