"""The listening report: totals, peak hour, top artists and top tracks as one long table.

Plays are aggregated once per (listener, song) with count and exact duration sum;
totals, top artists and top tracks are all derived from that aggregate (the shared
exchange is reused), and peak hour from a second (listener, hour) aggregate. That
is two aggregations of plays instead of five scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import columns as C
from encore.operators.ranking import ranking_order, top_k

DEC = T.DecimalType(38, 2)


def _section(df: DataFrame, by: Sequence[str], section: str, rank, item, artist, value) -> DataFrame:
    return df.select(
        *by, F.lit(section).alias("section"), rank.cast("int").alias("rank"),
        item.cast("string").alias("item"), artist.cast("string").alias("artist"),
        value.cast(DEC).alias("value"),
    )


def listening_report(plays: DataFrame, by: Sequence[str] = ("listener_id",), k: int = 5,
                     tz: str = "UTC") -> DataFrame:
    """Per listener (or, with ``by=()``, over the whole table) the report as (section, rank, item, artist, value).

    Per listener, plays are scanned twice: once into a song-level aggregate (plays
    and exact seconds per track name and artist) from which windows over each
    listener's aggregated rows give the totals, the top tracks and the top artists
    in one pass, and once into the (listener, hour) aggregate for the peak hour.
    """
    by = list(by)
    if not by:
        return _sections(plays, by, k, tz)
    songs = plays.groupBy(*by, "track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(C.exact_seconds("duration_s")).alias("seconds"),
    )
    listener = Window.partitionBy(*by)
    per_artist = Window.partitionBy(*by, "artist_name")
    ranked = (
        songs.withColumn("_total_plays", F.sum("plays").over(listener))
        .withColumn("_total_seconds", F.sum("seconds").over(listener))
        .withColumn("_artist_plays", F.sum("plays").over(per_artist))
        .withColumn("_track_rank", F.row_number().over(listener.orderBy(*ranking_order("plays", ["track_name", "artist_name"]))))
        .withColumn("_artist_rep", F.row_number().over(per_artist.orderBy(*ranking_order("plays", ["track_name"]))) == 1)
        .withColumn("_artist_rank", F.row_number().over(listener.orderBy(
            F.col("_artist_rep").desc(), *ranking_order("_artist_plays", ["artist_name"]))))
    )
    null = F.lit(None).cast("string")
    first = F.col("_track_rank") == 1
    entries = F.array(
        _entry("total_plays", 1, null, null, F.col("_total_plays"), first),
        _entry("total_hours", 1, null, null, C.round_hours(F.col("_total_seconds")), first),
        _entry("top_tracks", F.col("_track_rank"), F.col("track_name"), F.col("artist_name"), F.col("plays"),
              F.col("_track_rank") <= k),
        _entry("top_artists", F.col("_artist_rank"), F.col("artist_name"), null, F.col("_artist_plays"),
              F.col("_artist_rep") & (F.col("_artist_rank") <= k)),
    )
    sections = ranked.select(*by, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select(*by, "e.*")
    hours = plays.groupBy(*by, C.hour_of_day("played_at", tz).alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    peak = _section(top_k(hours, "plays", ["hour"], 1, by), by, "peak_hour", F.lit(1), F.col("hour"), F.lit(None),
                    F.col("plays"))
    return sections.unionByName(peak)


def _entry(section: str, rank, item, artist, value, keep):
    """One report row as a struct, or NULL when ``keep`` is false."""
    rank_col = F.lit(rank) if isinstance(rank, int) else rank
    return F.when(keep, F.struct(
        F.lit(section).alias("section"), rank_col.cast("int").alias("rank"), item.cast("string").alias("item"),
        artist.cast("string").alias("artist"), value.cast(DEC).alias("value"),
    ))


def _sections(plays: DataFrame, by: Sequence[str], k: int, tz: str) -> DataFrame:
    """The report as a union of separately planned sections (used for the whole table, where
    each ranking is a global top-k rather than a window)."""
    by = list(by)
    songs = plays.groupBy(*by, "track_name", "artist_name").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(C.exact_seconds("duration_s")).alias("seconds"),
    )
    totals = songs.groupBy(*by).agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"))
    artists = songs.groupBy(*by, "artist_name").agg(F.sum("plays").alias("plays"))
    hours = plays.groupBy(*by, C.hour_of_day("played_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    null = F.lit(None)
    one = F.lit(1)
    parts = [
        _section(totals, by, "total_plays", one, null, null, F.col("plays")),
        _section(totals, by, "total_hours", one, null, null, C.round_hours(F.col("seconds"))),
        _section(top_k(hours, "plays", ["hour"], 1, by), by, "peak_hour", one, F.col("hour"), null, F.col("plays")),
        _section(top_k(artists, "plays", ["artist_name"], k, by), by, "top_artists", F.col("rank"),
                 F.col("artist_name"), null, F.col("plays")),
        _section(top_k(songs, "plays", ["track_name", "artist_name"], k, by), by, "top_tracks", F.col("rank"),
                 F.col("track_name"), F.col("artist_name"), F.col("plays")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def whole_table_report(plays: DataFrame, k: int = 5) -> DataFrame:
    """The report over all plays as one account. An empty table gives only the two totals."""
    totals = plays.agg(
        F.count(F.lit(1)).alias("plays"), F.sum(C.exact_seconds("duration_s")).alias("seconds")
    )
    rest = listening_report(plays, by=(), k=k).where(~F.col("section").isin("total_plays", "total_hours"))
    null, one = F.lit(None), F.lit(1)
    return (
        _section(totals, [], "total_plays", one, null, null, F.col("plays"))
        .unionByName(_section(totals, [], "total_hours", one, null, null, C.round_hours(F.col("seconds"))))
        .unionByName(rest)
    )


_HOURS = ("CASE WHEN {s} IS NULL THEN NULL ELSE ((({s} * 1000000000)::HUGEINT * 100 + 1800000000000) "
          "// 3600000000000)::DECIMAL(38,0) / 100 END::DECIMAL(38,2)")

LISTENING_REPORT_SQL = f"""
WITH songs AS (SELECT listener_id, track_name, artist_name, count(*) AS plays,
                      sum(duration_s::DECIMAL(38,9)) AS seconds FROM plays GROUP BY 1, 2, 3),
tot AS (SELECT listener_id, sum(plays) AS plays, sum(seconds) AS seconds FROM songs GROUP BY 1),
hrs AS (SELECT listener_id, hour(timezone('UTC', played_at)) AS hour, count(*) AS plays FROM plays GROUP BY 1, 2),
ph AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, hour) AS rn FROM hrs),
ar AS (SELECT listener_id, artist_name, sum(plays) AS plays FROM songs GROUP BY 1, 2),
ta AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn FROM ar),
tt AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_name ASC NULLS LAST,
                                    artist_name ASC NULLS LAST) AS rn FROM songs)
SELECT listener_id, 'total_plays' AS section, 1 AS rank, NULL::VARCHAR AS item, NULL::VARCHAR AS artist,
       plays::DECIMAL(38,2) AS value FROM tot
UNION ALL SELECT listener_id, 'total_hours', 1, NULL, NULL, {_HOURS.format(s='seconds')} FROM tot
UNION ALL SELECT listener_id, 'peak_hour', 1, hour::VARCHAR, NULL, plays::DECIMAL(38,2) FROM ph WHERE rn = 1
UNION ALL SELECT listener_id, 'top_artists', rn::INTEGER, artist_name, NULL, plays::DECIMAL(38,2) FROM ta WHERE rn <= 5
UNION ALL SELECT listener_id, 'top_tracks', rn::INTEGER, track_name, artist_name, plays::DECIMAL(38,2) FROM tt WHERE rn <= 5
"""

WHOLE_TABLE_REPORT_SQL = f"""
WITH songs AS (SELECT track_name, artist_name, count(*) AS plays FROM plays GROUP BY 1, 2),
tot AS (SELECT count(*) AS plays, sum(duration_s::DECIMAL(38,9)) AS seconds FROM plays),
hrs AS (SELECT hour(timezone('UTC', played_at)) AS hour, count(*) AS plays FROM plays GROUP BY 1),
ph AS (SELECT *, row_number() OVER (ORDER BY plays DESC, hour) AS rn FROM hrs),
ar AS (SELECT artist_name, sum(plays) AS plays FROM songs GROUP BY 1),
ta AS (SELECT *, row_number() OVER (ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn FROM ar),
tt AS (SELECT *, row_number() OVER (ORDER BY plays DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn
       FROM songs)
SELECT 'total_plays' AS section, 1 AS rank, NULL::VARCHAR AS item, NULL::VARCHAR AS artist,
       plays::DECIMAL(38,2) AS value FROM tot
UNION ALL SELECT 'total_hours', 1, NULL, NULL, {_HOURS.format(s='seconds')} FROM tot
UNION ALL SELECT 'peak_hour', 1, hour::VARCHAR, NULL, plays::DECIMAL(38,2) FROM ph WHERE rn = 1
UNION ALL SELECT 'top_artists', rn::INTEGER, artist_name, NULL, plays::DECIMAL(38,2) FROM ta WHERE rn <= 5
UNION ALL SELECT 'top_tracks', rn::INTEGER, track_name, artist_name, plays::DECIMAL(38,2) FROM tt WHERE rn <= 5
"""
