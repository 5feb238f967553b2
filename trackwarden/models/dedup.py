"""Case-insensitive deduplication of tracks by title, artists and album."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackwarden.functions.sql import named_exprs
from trackwarden.models.staging import DERIVED_COLUMNS, STAGED_COLUMNS, select_staged
from trackwarden.operators.components import connected_components, star_edges
from trackwarden.operators.screening import bloom_split_duplicates
from trackwarden.operators.selection import keep_first

# Staged rows that match on these keys are duplicates. A null album is treated as an empty string.
DEDUP_KEYS = {
    "title_match": "lower(track_name)",
    "artists_match": "lower(artists)",
    "album_match": "lower(coalesce(album_name, ''))",
}

# Columns that identify a deduplicated track in query results.
TRACK_COLUMNS = ["track_key", "track_name", "artists", "album_name"]

_SCORES = ["popularity_score", "streaming_counts"]
_NAMES = ["track_name", "artists", "album_name"]
# Duplicates with the same `track_key` have the same names, so names never break a tie; nor do derived columns.
_TIE_BREAKERS = [
    name for name in STAGED_COLUMNS if name not in {*DERIVED_COLUMNS, *_SCORES, *_NAMES}
]


def deduplicate(staged: DataFrame) -> DataFrame:
    """Return the top-ranked record for each track, with the track's staged row count as `duplicate_count`."""
    best_records = select_best_records(
        staged, [*STAGED_COLUMNS, "duplicate_count"], screened=True
    )
    return best_records.selectExpr(
        "* EXCEPT (duplicate_count)",
        "1 AS duplicate_rank",
        "duplicate_count",
        "duplicate_count > 1 AS had_duplicates",
    )


def select_best_records(
    staged: DataFrame, columns: Sequence[str], screened: bool = False
) -> DataFrame:
    """Select `columns` from each track's top-ranked record: staged columns, `DEDUP_KEYS` or `duplicate_count`.

    Records are ordered by descending popularity, then descending streams, then the other staged columns. Tie-breakers
    after the last requested column cannot affect the result and are pruned before the shuffle.
    With `screened`, a Bloom filter lets tracks without duplicates bypass the shuffle. This costs two extra scans
    and is worthwhile for wide rows.
    """
    required_columns = {
        source
        for name in columns
        for source in (DERIVED_COLUMNS[name][1] if name in DERIVED_COLUMNS else [name])
    }
    name_columns = [name for name in _NAMES if name in required_columns]
    ranking_columns = (
        required_columns | {"track_key"} if name_columns else required_columns
    )
    tie_breaker_count = max(
        (
            index + 1
            for index, name in enumerate(_TIE_BREAKERS)
            if name in ranking_columns
        ),
        default=0,
    )
    tie_breakers = _TIE_BREAKERS[:tie_breaker_count]
    candidates = staged.select(
        *named_exprs(**DEDUP_KEYS), *_SCORES, *tie_breakers, *name_columns
    )
    order_by = [*(f"{score} DESC" for score in _SCORES), *tie_breakers]
    possible_duplicates, unique_records = (
        bloom_split_duplicates(candidates, list(DEDUP_KEYS))
        if screened
        else (candidates, None)
    )
    best_records = keep_first(
        possible_duplicates, list(DEDUP_KEYS), order_by, {"duplicate_count": "count(*)"}
    )
    if screened:
        # A small file is read by a single task. Repartition so downstream tables don't inherit that low parallelism.
        if (
            2 * staged.select().rdd.getNumPartitions()
            < staged.sparkSession.sparkContext.defaultParallelism
        ):
            unique_records = unique_records.repartition(*DEDUP_KEYS)
        best_records = best_records.unionByName(
            unique_records.selectExpr("*", "1L AS duplicate_count")
        )
    return select_staged(best_records, columns)


def link_source_ids(staged: DataFrame) -> DataFrame:
    """Cluster the source ids that refer to the same track.

    Ids are linked if they share a deduplication key. Links are transitive, so an id that appears under several
    titles connects those tracks. The `cluster_id` is the lowest source id in the cluster.
    """
    records_with_id = staged.filter("source_id IS NOT NULL").select(
        "source_id", *named_exprs(**DEDUP_KEYS)
    )
    clusters = connected_components(
        star_edges(records_with_id, list(DEDUP_KEYS), "source_id")
    )
    source_ids = records_with_id.select("source_id").distinct()
    return source_ids.join(
        clusters.withColumnRenamed("node", "source_id"), "source_id", "left"
    ).select(
        "source_id",
        *named_exprs(
            cluster_id="coalesce(component, source_id)",
            cluster_size="coalesce(component_size, 1)",
        ),
    )
