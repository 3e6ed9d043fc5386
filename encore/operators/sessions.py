"""Listening sessions and platform mix per listener.

A session is a maximal sequence of a listener's plays in time order where each play
starts within ``gap_minutes`` of the previous one (instants are play times). It is
found with the same bucketed stitching as repeat runs, so no task holds a whole
listener's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators.streaks import mark_runs


def within_gap(gap_minutes: int):
    gap_us = gap_minutes * 60 * 1_000_000

    def continues(prev: Column, cur: Column) -> Column:
        return (F.unix_micros(cur["played_at"]) - F.unix_micros(prev["played_at"])) <= F.lit(gap_us)

    return continues


def listening_sessions(plays: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """One row per (listener, session): start, end, plays and hours."""
    marked = mark_runs(plays, fields=("played_at",), continues=within_gap(gap_minutes),
                       bucket_seconds=bucket_seconds)
    return marked.groupBy("listener_id", F.col("run_no").alias("session_no")).agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
        F.count(F.lit(1)).alias("plays"),
        C.round_hours(F.sum(C.exact_seconds("duration_s"))).alias("hours"),
    )


def listening_sessions_by_platform(plays: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions that also end where the platform changes, with the platform they were handed over from.

    NULL platforms equal each other. ``handed_from`` is set if the previous session ended at
    most ``gap_minutes`` before this one began and both platforms are known.
    """
    near = within_gap(gap_minutes)
    marked = mark_runs(plays, fields=("played_at", "platform"), bucket_seconds=bucket_seconds,
                       continues=lambda prev, cur: near(prev, cur) & prev["platform"].eqNullSafe(cur["platform"]))
    sessions = marked.groupBy("listener_id", F.col("run_no").alias("session_no"), "platform").agg(
        F.min("played_at").alias("started_at"), F.max("played_at").alias("ended_at"),
        F.count(F.lit(1)).alias("plays"), (F.sum("duration_s") / 3600).alias("hours"))
    before = Window.partitionBy("listener_id").orderBy("session_no")  # one row per session
    gap_us = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(before))
    handed = F.when((gap_us <= gap_minutes * 60_000_000) & F.col("platform").isNotNull(), F.lag("platform").over(before))
    return sessions.select("listener_id", "session_no", "started_at", "ended_at", "platform", "plays", "hours",
                           handed.alias("handed_from"))


def platform_listening(plays: DataFrame) -> DataFrame:
    """Plays, hours and share of plays per listener and platform (NULL platform is a group)."""
    per = plays.groupBy("listener_id", "platform").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(C.exact_seconds("duration_s")).alias("_s")
    )
    total = F.sum("plays").over(Window.partitionBy("listener_id"))
    return per.select(
        "listener_id", "platform", "plays", C.round_hours(F.col("_s")).alias("hours"),
        (F.col("plays") / total).cast("double").alias("share"),
    )


_HOURS = ("CASE WHEN {s} IS NULL THEN NULL ELSE ((({s} * 1000000000)::HUGEINT * 100 + 1800000000000) "
          "// 3600000000000)::DECIMAL(38,0) / 100 END::DECIMAL(38,2)")

LISTENING_SESSIONS_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN epoch_us(played_at) - epoch_us(lag(played_at) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS n
  FROM plays WINDOW w AS (PARTITION BY listener_id ORDER BY played_at, track_id)),
r AS (SELECT *, sum(n) OVER (PARTITION BY listener_id ORDER BY played_at, track_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM m)
SELECT listener_id, session_no::BIGINT AS session_no, min(played_at) AS started_at, max(played_at) AS ended_at,
       count(*) AS plays, {_HOURS.format(s='sum(duration_s::DECIMAL(38,9))')} AS hours
FROM r GROUP BY listener_id, session_no
"""

PLATFORM_LISTENING_SQL = f"""
WITH p AS (SELECT listener_id, platform, count(*) AS plays, sum(duration_s::DECIMAL(38,9)) AS s
           FROM plays GROUP BY 1, 2)
SELECT listener_id, platform, plays, {_HOURS.format(s='s')} AS hours,
       plays::DOUBLE / sum(plays) OVER (PARTITION BY listener_id) AS share
FROM p
"""


def daily_activity(plays: DataFrame) -> DataFrame:
    """Plays, hours and distinct songs (track name with artist name, both set) per listener and UTC day."""
    return plays.groupBy("listener_id", F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        C.round_hours(F.sum(C.exact_seconds("duration_s"))).alias("hours"),
        F.count_distinct("track_name", "artist_name").alias("songs"),
    )


def artist_loyalty(plays: DataFrame) -> DataFrame:
    """Per listener and UTC year: the top artist's share of that year's plays (ties to the smallest name)."""
    from encore.operators.analytics import yearly_top_artist

    top = yearly_top_artist(plays)
    return top.select(
        "listener_id", "year", "artist_name", "plays", "year_plays",
        (F.col("plays") / F.col("year_plays")).cast("double").alias("share"),
    )


DAILY_ACTIVITY_SQL = f"""
SELECT listener_id, timezone('UTC', played_at)::DATE AS day, count(*) AS plays,
       {_HOURS.format(s='sum(duration_s::DECIMAL(38,9))')} AS hours,
       count(DISTINCT CASE WHEN track_name IS NOT NULL AND artist_name IS NOT NULL
                           THEN (track_name, artist_name) END) AS songs
FROM plays GROUP BY 1, 2
"""

ARTIST_LOYALTY_SQL = """
WITH c AS (
  SELECT listener_id, year(timezone('UTC', played_at))::INTEGER AS year, artist_name, count(*) AS plays
  FROM plays GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id, year ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn,
         sum(plays) OVER (PARTITION BY listener_id, year) AS year_plays
  FROM c)
SELECT listener_id, year, artist_name, plays, year_plays::BIGINT AS year_plays, plays::DOUBLE / year_plays AS share
FROM r WHERE rn = 1
"""
