"""Popularity-based fallback recommendations for listeners missing from the published snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, expr

from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import with_global_index, top_k_per_group
from spinlake.operators.sequences import with_next_values
from spinlake.recommend.matrix import main_artists
from spinlake.recommend.model import LIST_LENGTH
from spinlake.workspace import materialize

_PLACES_PER_SLICE = 100_000


def build_fallback_recommendations(
    play_counts: DataFrame, snapshot: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each cold-start user's top ``k`` unplayed songs by listener count, with their main artists.

    To avoid a cross join of users and songs, songs are ranked globally by popularity and a user's unplayed songs
    are derived from the gaps between the ranks of their played songs.
    """
    plays = materialize(play_counts)
    titled_plays = plays.filter("song != ''")
    listener_counts = titled_plays.groupBy("song").agg(
        count_distinct("user_id").alias("listeners")
    )
    ranked_songs = with_global_index(
        listener_counts, [desc("listeners"), "song"], "place"
    )

    cold_start_plays = lookup_join(
        plays, snapshot.select("user_id").distinct(), "user_id", "left_anti"
    )
    # The sentinel rank -1 captures the gap before a user's highest-ranked played song.
    played_ranks = (
        lookup_join(
            cold_start_plays, ranked_songs.select("song", "place"), "song", "left"
        )
        .select("user_id", expr("explode(array(-1L, coalesce(place, -1L))) AS place"))
        .distinct()
    )
    gaps = with_next_values(
        played_ranks, ["user_id"], ["place"], ["place"], [_PLACES_PER_SLICE]
    )
    first_gaps = top_k_per_group(
        gaps.filter("NOT next_place <=> place + 1"), ["user_id"], ["place"], k, "gap"
    )
    candidates = first_gaps.select(
        "user_id",
        expr(
            f"explode(sequence(place + 1, least(next_place - 1, place + {k}))) AS place"
        ),
    )
    recommendations = top_k_per_group(candidates, ["user_id"], ["place"], k, "rec_rank")
    song_lookup = ranked_songs.join(main_artists(titled_plays), "song")
    return lookup_join(recommendations, song_lookup, "place").select(
        "user_id", "rec_rank", "song", "artist", "listeners"
    )
