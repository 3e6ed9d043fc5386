"""Global popularity: which tracks to look up, two-hop lookups and ranked results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ranking import top_k

CANDIDATE_COLUMNS = ["track_id", "track_name", "artist_names"]


def stream_candidates(plays: DataFrame, playlist_tracks: DataFrame, excluded_size: int = 100) -> DataFrame:
    """Distinct (track_id, track_name, artist_names) from plays and from playlists not of the excluded size."""
    sizes = playlist_tracks.groupBy("playlist_id").agg(F.count("track_id").alias("_n"))
    qualifying = playlist_tracks.join(
        sizes.where(F.col("_n") != excluded_size).select("playlist_id"), "playlist_id", "left_semi"
    )
    from_plays = plays.where(F.col("track_id").isNotNull()).select(*CANDIDATE_COLUMNS)
    from_lists = qualifying.where(F.col("track_id").isNotNull()).select(*CANDIDATE_COLUMNS)
    return from_plays.unionByName(from_lists).distinct()


def unfetched_tracks(candidates: DataFrame, stream_counts: DataFrame) -> DataFrame:
    """Candidates whose track id was never stored, even with a NULL count."""
    return candidates.join(stream_counts.select("track_id"), "track_id", "left_anti")


def stream_count_lookups(unfetched: DataFrame, song_ids: DataFrame, audience: DataFrame) -> DataFrame:
    """Track id -> usable song uuid -> count by position; tracks without a usable uuid give no row."""
    tracks = unfetched.select("track_id").distinct()
    usable = song_ids.where(F.col("usable")).select("track_id", "uuid")
    counts = audience.select("uuid", "stream_count")
    return tracks.join(usable, "track_id").join(counts, "uuid", "left").select("track_id", "uuid", "stream_count")


def stream_count_rows(unfetched: DataFrame, lookups: DataFrame, fetched_at: Column) -> DataFrame:
    """One stream_counts row per remaining candidate spelling; one lookup per track id."""
    return unfetched.join(lookups, "track_id").select(
        *CANDIDATE_COLUMNS, F.col("uuid").alias("chart_uuid"), "stream_count",
        fetched_at.cast("timestamp").alias("fetched_at"),
    )


def top_global_streams(plays: DataFrame, stream_counts: DataFrame, k: int = 10,
                       by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Each listener's played songs ranked by the highest known global stream count.

    Plays are reduced to distinct (listener, track, song) before the join, and counts
    to one row per track id, so neither repeated plays nor a hot track blow up the join.
    """
    counts = stream_counts.where(F.col("stream_count").isNotNull()).groupBy("track_id").agg(
        F.max("stream_count").alias("stream_count")
    )
    played = plays.select(*by, "track_id", "track_name", "artist_name").distinct()
    songs = played.join(counts, "track_id").groupBy(*by, "track_name", "artist_name").agg(
        F.max("stream_count").alias("stream_count")
    )
    return top_k(songs, "stream_count", ["track_name", "artist_name"], k, by).select(
        *by, "rank", "track_name", "artist_name", "stream_count"
    )


STREAM_CANDIDATES_SQL = """
SELECT DISTINCT track_id, track_name, artist_names FROM (
  SELECT track_id, track_name, artist_names FROM plays WHERE track_id IS NOT NULL
  UNION ALL
  SELECT track_id, track_name, artist_names FROM playlist_tracks
  WHERE track_id IS NOT NULL AND playlist_id IN (
    SELECT playlist_id FROM playlist_tracks GROUP BY playlist_id HAVING count(track_id) <> 100))
"""

UNFETCHED_TRACKS_SQL = """
SELECT * FROM (""" + STREAM_CANDIDATES_SQL + """) c
WHERE NOT EXISTS (SELECT 1 FROM stream_counts s WHERE s.track_id = c.track_id)
"""

TOP_GLOBAL_STREAMS_SQL = """
WITH c AS (SELECT track_id, max(stream_count) AS stream_count FROM stream_counts
           WHERE stream_count IS NOT NULL GROUP BY track_id),
s AS (SELECT p.listener_id, p.track_name, p.artist_name, max(c.stream_count) AS stream_count
      FROM plays p JOIN c ON p.track_id = c.track_id GROUP BY 1, 2, 3)
SELECT listener_id, rn::INTEGER AS rank, track_name, artist_name, stream_count FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY stream_count DESC,
                               track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn FROM s)
WHERE rn <= 10
"""
