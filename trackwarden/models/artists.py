"""Artist-level models built from the credits of deduplicated tracks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from trackwarden.functions.ladders import label_by_threshold, case_when
from trackwarden.functions.sql import named_exprs
from trackwarden.functions.text import split_artist_credit
from trackwarden.models.measures import aggregate_measures
from trackwarden.operators.components import connected_components
from trackwarden.operators.frames import run_concurrently, union_all
from trackwarden.operators.joins import null_safe_join, lookup_join
from trackwarden.operators.profiles import count_duplicates
from trackwarden.operators.selection import keep_first
from trackwarden.storage.scratch import materialize

ARTIST_KEY = "artist_name_normalized"

# Track columns that `artist_careers` requires in addition to the artist credit.
CAREER_INPUTS = [
    "track_key",
    "genre",
    "country",
    "release_year",
    "popularity_score",
    "streaming_counts",
]

_CAREER_MEASURES = """
    track_count avg_popularity max_popularity min_popularity total_streams avg_streams_per_track
    genre_count primary_genre country_count primary_country
    first_release_year last_release_year career_span_years
""".split()

_ARTIST_GROUPS_PER_REPLICA = 256

# Artist tier expressions and their thresholds.
CAREER_TIERS = {
    "artist_tier": case_when(
        {
            "track_count >= 50 AND avg_popularity >= 60": "Top Tier",
            "track_count >= 20 AND avg_popularity >= 40": "Established",
            "track_count >= 5 AND avg_popularity >= 20": "Rising",
        },
        "Emerging",
    ),
    "streaming_tier": label_by_threshold(
        "total_streams",
        {
            1_000_000_000: "Billion+",
            100_000_000: "100M+",
            10_000_000: "10M+",
            1_000_000: "1M+",
        },
        "Under 1M",
    ),
}


def split_credits(tracks: DataFrame, extra_separators: Sequence[str] = ()) -> DataFrame:
    """Explode credits into one row per track and credited name, with its `position`. The id is case-insensitive."""
    exploded = tracks.selectExpr(
        "*",
        f"posexplode({split_artist_credit('artists', extra_separators)}) AS (_index, _name)",
    )
    credit_columns = named_exprs(
        position="_index + 1",
        artist_name="_name",
        artist_name_normalized="lower(_name)",
        artist_id="md5(lower(_name))",
    )
    return exploded.select("*", *credit_columns).drop("_index", "_name")


def artist_measures(credits: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Aggregate the given measures per artist.

    A track that credits an artist twice counts once in `track_count`, but has double weight in the other measures.
    """
    aggregated = aggregate_measures(
        credits, [ARTIST_KEY], measure_names, track_count="count(track_key)"
    )
    columns = [
        (
            "track_count - coalesce(repeats, 0) AS track_count"
            if name == "track_count"
            else name
        )
        for name in measure_names
    ]
    return aggregated.join(
        count_duplicates(credits, [ARTIST_KEY], "track_key"), ARTIST_KEY, "left"
    ).selectExpr(ARTIST_KEY, *columns)


def artist_careers(tracks: DataFrame, canonical: bool = False) -> DataFrame:
    """Return career measures and tiers, one row per spelling. All spellings of an artist share an id and measures.

    With `canonical`, only the most frequent spelling is kept, so the id is unique.
    """
    credits = materialize(
        split_credits(tracks).select("artist_name", ARTIST_KEY, *CAREER_INPUTS),
        dense=True,
    )
    careers = artist_measures(credits, _CAREER_MEASURES)
    spellings = (
        _most_used_spellings(credits)
        if canonical
        else credits.select("artist_name", ARTIST_KEY).distinct()
    )
    return spellings.join(careers, ARTIST_KEY).select(
        *named_exprs(artist_id=f"md5({ARTIST_KEY})"),
        "artist_name",
        ARTIST_KEY,
        *_CAREER_MEASURES,
        *named_exprs(**CAREER_TIERS),
    )


def canonical_names(tracks: DataFrame) -> DataFrame:
    """Return one row per artist, with the most frequently credited spelling."""
    return _most_used_spellings(split_credits(tracks)).select(
        *named_exprs(artist_id=f"md5({ARTIST_KEY})"), "*"
    )


def collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Return each artist's direct collaborator count and connected component in the collaboration graph."""
    members_expr = f"sort_array(array_distinct(transform({split_artist_credit('artists')}, name -> lower(name))))"
    lineups = materialize(tracks.select(*named_exprs(members=members_expr)).distinct())
    collaborations = lineups.filter("size(members) > 1")
    edges = collaborations.selectExpr("members[0] AS a", "explode(members) AS b")
    components, collaborator_counts = run_concurrently(
        tracks.sparkSession,
        [
            partial(connected_components, edges),
            partial(_collaborator_counts, collaborations),
        ],
    )
    artists = lineups.selectExpr("explode(members) AS node").distinct()
    return (
        artists.join(collaborator_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            *named_exprs(
                artist_name_normalized="node",
                collaborator_count="coalesce(collaborators, 0)",
                group_name="coalesce(component, node)",
                group_size="coalesce(component_size, 1)",
            )
        )
    )


def _most_used_spellings(credits: DataFrame) -> DataFrame:
    spellings = credits.groupBy(ARTIST_KEY, "artist_name").agg(
        *named_exprs(uses="count(*)")
    )
    totals = {"spelling_count": "count(*)", "credit_count": "sum(uses)"}
    return keep_first(
        spellings, [ARTIST_KEY], ["uses DESC", "artist_name"], totals
    ).drop("uses")


def _collaborator_counts(lineups: DataFrame) -> DataFrame:
    """Count each artist's distinct collaborators, given distinct lineups of two or more artists.

    Artists who appear in exactly the same lineups have the same count, so it is computed once per such group
    (the `troupe` column). Overlapping credits with thousands of names then produce a few groups instead of
    millions of pairs.
    """
    memberships = lineups.selectExpr(
        "unhex(md5(array_join(members, ';'))) AS lineup", "explode(members) AS node"
    )
    lineup_set_hash = "struct(bit_xor(xxhash64(1, lineup)) AS high, bit_xor(xxhash64(2, lineup)) AS low)"
    artists = materialize(
        memberships.groupBy("node").agg(*named_exprs(troupe=lineup_set_hash))
    )
    artist_groups = artists.groupBy("troupe").agg(
        *named_exprs(node="min(node)", artists="count(*)")
    )
    group_memberships = materialize(
        lookup_join(memberships, artist_groups, ["node"], "inner").drop("node")
    )
    reachable_counts = lookup_join(
        artists, _count_reachable_artists(group_memberships), ["troupe"]
    )
    return reachable_counts.select("node", *named_exprs(collaborators="artists - 1"))


def _count_reachable_artists(memberships: DataFrame) -> DataFrame:
    """Count the distinct artists across all lineups of each artist group (`troupe`).

    A group's largest lineup contributes its size without being exploded. Only its other lineups are exploded to
    find additional groups. That join is salted, replicating large lineups to spread the work across tasks.
    """
    lineup_aggs = named_exprs(
        partners="collect_list(struct(troupe AS partner, artists))",
        artists="sum(artists)",
    )
    lineups = materialize(
        memberships.groupBy("lineup").agg(
            *lineup_aggs, *named_exprs(troupes="count(*)")
        )
    )
    memberships_with_sizes = materialize(
        null_safe_join(
            memberships.drop("artists"), lineups.drop("partners"), ["lineup"]
        )
    )
    largest_lineups = materialize(
        keep_first(memberships_with_sizes, ["troupe"], ["troupes DESC", "lineup"])
    )

    replica_count = f"ceil(troupes / {_ARTIST_GROUPS_PER_REPLICA})"
    other_lineups = null_safe_join(
        memberships_with_sizes,
        largest_lineups.selectExpr("troupe", "lineup AS largest"),
        ["troupe"],
    ).filter("lineup != largest")
    replicated_lineups = lineups.selectExpr(
        "lineup", "partners", f"explode(sequence(0, {replica_count} - 1)) AS copy"
    )
    partners = (
        other_lineups.selectExpr(
            "troupe",
            "largest",
            "lineup",
            f"pmod(xxhash64(troupe), {replica_count}) AS copy",
        )
        .join(replicated_lineups.hint("merge"), ["lineup", "copy"])
        .selectExpr("troupe", "largest", "inline(partners)")
    )
    counted_partners = memberships.selectExpr("lineup AS largest", "troupe AS partner")
    additional_partners = (
        partners.join(counted_partners, ["largest", "partner"], "left_anti")
        .select("troupe", "partner", "artists")
        .distinct()
    )
    return (
        union_all([largest_lineups, additional_partners])
        .groupBy("troupe")
        .agg(*named_exprs(artists="sum(artists)"))
    )
