"""Listening analytics over the plays and past_skips tables.

Every aggregate is per listener (``by``) and is planned as a hash aggregate with a
map-side partial step, so a hot artist or a very active listener is combined before
the shuffle. Rankings run on the aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import columns as C
from encore.operators.ranking import top_k

BY = ("listener_id",)


def total_plays(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Row count per listener (every row once, whatever its NULLs)."""
    return plays.groupBy(*by).agg(F.count(F.lit(1)).alias("plays"))


def total_hours(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sum of duration_s / 3600 per listener, exact on decimals, rounded half up to 2 places."""
    return plays.groupBy(*by).agg(
        C.round_hours(F.sum(C.exact_seconds("duration_s"))).alias("hours")
    )


def unique_artists(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct non-NULL artist names per listener (names, not ids)."""
    return plays.groupBy(*by).agg(F.count_distinct("artist_name").alias("artists"))


def unique_tracks(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct (track_name, artist_name) pairs per listener; a pair with a NULL is not counted."""
    return plays.groupBy(*by).agg(F.count_distinct("track_name", "artist_name").alias("tracks"))


def first_play(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Earliest play per listener; ties go to the lowest track_id.

    The earliest instant is a hash aggregate over all plays; only the plays at that
    instant go into the tie-break, whose struct minimum has to sort.
    """
    first = F.min(F.struct("played_at", "track_id", "track_name", "artist_name")).alias("f")
    if by:
        earliest = plays.groupBy(*by).agg(F.min("played_at").alias("played_at"))
        plays = plays.join(earliest, [*by, "played_at"], "left_semi")
    return plays.groupBy(*by).agg(first).select(*by, "f.*")


def peak_hour(plays: DataFrame, tz: str = "UTC", by: Sequence[str] = BY) -> DataFrame:
    """Hour of day (in ``tz``) with most plays per listener; ties go to the lower hour."""
    hourly = plays.groupBy(*by, C.hour_of_day("played_at", tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    return top_k(hourly, "plays", ["hour"], 1, by).select(*by, "hour", "plays")


def top_artists(plays: DataFrame, k: int = 5, by: Sequence[str] = BY) -> DataFrame:
    """Most played artist names per listener; NULL is a group of its own."""
    counts = plays.groupBy(*by, "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    return top_k(counts, "plays", ["artist_name"], k, by).select(*by, "rank", "artist_name", "plays")


def top_tracks(plays: DataFrame, k: int = 5, by: Sequence[str] = BY) -> DataFrame:
    """Most played songs (track name with artist name) per listener."""
    counts = plays.groupBy(*by, "track_name", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    return top_k(counts, "plays", ["track_name", "artist_name"], k, by).select(
        *by, "rank", "track_name", "artist_name", "plays"
    )


def most_skipped(skips: DataFrame, k: int = 10, by: Sequence[str] = BY) -> DataFrame:
    """Most skipped songs per listener, a song being (track_name, artist_names) of past_skips."""
    counts = skips.groupBy(*by, "track_name", "artist_names").agg(F.count(F.lit(1)).alias("skips"))
    return top_k(counts, "skips", ["track_name", "artist_names"], k, by).select(
        *by, "rank", "track_name", "artist_names", "skips"
    )


def genre_plays(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Rows carrying each genre per listener; NULL lists and empty pieces contribute nothing."""
    genres = F.array_distinct(F.split(F.col("artist_genres"), ",", -1))
    exploded = plays.where(F.col("artist_genres").isNotNull()).select(
        *by, F.explode(genres).alias("genre")
    )
    return exploded.where(F.col("genre") != "").groupBy(*by, "genre").agg(
        F.count(F.lit(1)).alias("plays")
    )


def top_genre(plays: DataFrame, k: int = 1, by: Sequence[str] = BY) -> DataFrame:
    """Most played genre per listener (ties to the smallest genre)."""
    ranked = top_k(genre_plays(plays, by), "plays", ["genre"], k, by)
    cols = [*by, "genre", "plays"] if k == 1 else [*by, "rank", "genre", "plays"]
    return ranked.select(*cols)


def monthly_listening(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plays and hours per listener and UTC calendar month."""
    month = F.trunc(F.to_date("played_at"), "month").alias("month")
    return plays.groupBy(*by, month).agg(
        F.count(F.lit(1)).alias("plays"),
        C.round_hours(F.sum(C.exact_seconds("duration_s"))).alias("hours"),
    )


def yearly_top_artist(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Most played artist per listener and UTC year, with that year's total plays.

    The year total is a window sum over the aggregated (listener, year, artist) rows,
    so the aggregate feeds one branch instead of being joined to itself.
    """
    keyed = plays.select(*by, F.year("played_at").alias("year"), "artist_name")
    counts = keyed.groupBy(*by, "year", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    with_total = counts.withColumn("year_plays", F.sum("plays").over(Window.partitionBy(*by, "year")))
    ranked = top_k(with_total, "plays", ["artist_name"], 1, [*by, "year"])
    return ranked.select(
        *by, F.col("year").cast("int").alias("year"), "artist_name", "plays",
        F.col("year_plays").cast("bigint").alias("year_plays"),
    )


def skip_share_by_track(plays: DataFrame, skips: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plays, skips and skip share per listener and track.

    Both tables are tagged and unioned into one aggregate (partially aggregated on
    each side), so there is one shuffle and no join.
    """
    tagged = plays.where(F.col("track_id").isNotNull()).select(
        *by, "track_id", F.lit(1).alias("_p"), F.lit(0).alias("_s")
    ).unionByName(skips.where(F.col("track_id").isNotNull()).select(
        *by, "track_id", F.lit(0).alias("_p"), F.lit(1).alias("_s")
    ))
    both = tagged.groupBy(*by, "track_id").agg(
        F.sum("_p").cast("bigint").alias("plays"), F.sum("_s").cast("bigint").alias("skips")
    )
    return both.select(
        *by, "track_id", "plays", "skips",
        (F.col("skips").cast("double") / (F.col("plays") + F.col("skips")).cast("double")).alias("skip_share"),
    )


def high_water_marks(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Each listener's ingest cursor: latest played_at and its epoch milliseconds."""
    return plays.groupBy(*by).agg(F.max("played_at").alias("last_played_at")).select(
        *by, "last_played_at", C.epoch_ms("last_played_at").alias("cursor_ms")
    )


def all_listeners_top_artists(plays: DataFrame, k: int = 5) -> DataFrame:
    """Most played artist names over the whole table, listeners ignored."""
    counts = plays.groupBy("artist_name").agg(F.count(F.lit(1)).alias("plays"))
    return top_k(counts, "plays", ["artist_name"], k).select("rank", "artist_name", "plays")


def pending_artist_tracks(plays: DataFrame) -> DataFrame:
    """Tracks with at least one play still lacking a primary artist, with the number of such plays."""
    return (
        plays.where(F.col("primary_artist_id").isNull() & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("pending_plays"))
    )


def approx_unique_artists(plays: DataFrame, rsd: float = 0.01, by: Sequence[str] = BY) -> DataFrame:
    """HyperLogLog++ estimate of distinct artist names per listener (fixed memory per group)."""
    return plays.groupBy(*by).agg(
        F.approx_count_distinct("artist_name", rsd).cast(T.DoubleType()).alias("artists_estimate")
    )


def approx_unique_tracks(plays: DataFrame, rsd: float = 0.01, by: Sequence[str] = BY) -> DataFrame:
    """HyperLogLog++ estimate of distinct (track_name, artist_name) pairs with both set, per listener."""
    pair = F.when(
        F.col("track_name").isNotNull() & F.col("artist_name").isNotNull(),
        F.struct("track_name", "artist_name"),
    )
    return plays.groupBy(*by).agg(
        F.approx_count_distinct(pair, rsd).cast(T.DoubleType()).alias("tracks_estimate")
    )


# ---- reference SQL (DuckDB) over views named like the tables ----------------

TOTAL_PLAYS_SQL = "SELECT listener_id, count(*) AS plays FROM plays GROUP BY listener_id"

# Exact decimal hours: (sum of seconds) / 3600 rounded half up to cents, in integer arithmetic.
TOTAL_HOURS_SQL = """
SELECT listener_id,
       CASE WHEN s IS NULL THEN NULL
            ELSE (((s * 1000000000)::HUGEINT * 100 + 1800000000000) // 3600000000000)::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS hours
FROM (SELECT listener_id, sum(duration_s::DECIMAL(38,9)) AS s FROM plays GROUP BY listener_id)
"""

UNIQUE_ARTISTS_SQL = "SELECT listener_id, count(DISTINCT artist_name) AS artists FROM plays GROUP BY listener_id"

UNIQUE_TRACKS_SQL = """
SELECT listener_id,
       count(DISTINCT CASE WHEN track_name IS NOT NULL AND artist_name IS NOT NULL
                           THEN (track_name, artist_name) END) AS tracks
FROM plays GROUP BY listener_id
"""

FIRST_PLAY_SQL = """
SELECT listener_id, played_at, track_id, track_name, artist_name FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at, track_id,
                               track_name NULLS FIRST, artist_name NULLS FIRST) AS rn FROM plays)
WHERE rn = 1
"""

PEAK_HOUR_SQL = """
SELECT listener_id, hour, plays FROM (
  SELECT listener_id, hour, plays,
         row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, hour) AS rn
  FROM (SELECT listener_id, hour(timezone('UTC', played_at))::INTEGER AS hour, count(*) AS plays
        FROM plays GROUP BY 1, 2))
WHERE rn = 1
"""

TOP_ARTISTS_SQL = """
SELECT listener_id, rn::INTEGER AS rank, artist_name, plays FROM (
  SELECT listener_id, artist_name, plays,
         row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn
  FROM (SELECT listener_id, artist_name, count(*) AS plays FROM plays GROUP BY 1, 2))
WHERE rn <= 5
"""

TOP_TRACKS_SQL = """
SELECT listener_id, rn::INTEGER AS rank, track_name, artist_name, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id
                               ORDER BY plays DESC, track_name ASC NULLS LAST, artist_name ASC NULLS LAST) AS rn
  FROM (SELECT listener_id, track_name, artist_name, count(*) AS plays FROM plays GROUP BY 1, 2, 3))
WHERE rn <= 5
"""

MOST_SKIPPED_SQL = """
SELECT listener_id, rn::INTEGER AS rank, track_name, artist_names, skips FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id
                               ORDER BY skips DESC, track_name ASC NULLS LAST, artist_names ASC NULLS LAST) AS rn
  FROM (SELECT listener_id, track_name, artist_names, count(*) AS skips FROM past_skips GROUP BY 1, 2, 3))
WHERE rn <= 10
"""

TOP_GENRE_SQL = """
WITH g AS (
  SELECT listener_id, genre, count(*) AS plays FROM (
    SELECT listener_id, rid, genre FROM (
      SELECT listener_id, row_number() OVER () AS rid, unnest(string_split(artist_genres, ',')) AS genre
      FROM plays WHERE artist_genres IS NOT NULL)
    WHERE genre <> '' GROUP BY listener_id, rid, genre)
  GROUP BY listener_id, genre)
SELECT listener_id, genre, plays FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, genre) AS rn FROM g)
WHERE rn = 1
"""

MONTHLY_LISTENING_SQL = """
SELECT listener_id, month, plays,
       CASE WHEN s IS NULL THEN NULL
            ELSE (((s * 1000000000)::HUGEINT * 100 + 1800000000000) // 3600000000000)::DECIMAL(38,0) / 100
       END::DECIMAL(38,2) AS hours
FROM (SELECT listener_id, date_trunc('month', timezone('UTC', played_at))::DATE AS month,
             count(*) AS plays, sum(duration_s::DECIMAL(38,9)) AS s
      FROM plays GROUP BY 1, 2)
"""

YEARLY_TOP_ARTIST_SQL = """
WITH c AS (
  SELECT listener_id, year(timezone('UTC', played_at))::INTEGER AS year, artist_name, count(*) AS plays
  FROM plays GROUP BY 1, 2, 3),
r AS (
  SELECT *, row_number() OVER (PARTITION BY listener_id, year ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn,
         sum(plays) OVER (PARTITION BY listener_id, year) AS year_plays
  FROM c)
SELECT listener_id, year, artist_name, plays, year_plays::BIGINT AS year_plays FROM r WHERE rn = 1
"""

SKIP_SHARE_BY_TRACK_SQL = """
WITH p AS (SELECT listener_id, track_id, count(*) AS plays FROM plays WHERE track_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT listener_id, track_id, count(*) AS skips FROM past_skips WHERE track_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(p.listener_id, s.listener_id) AS listener_id, coalesce(p.track_id, s.track_id) AS track_id,
       coalesce(plays, 0) AS plays, coalesce(skips, 0) AS skips,
       coalesce(skips, 0)::DOUBLE / (coalesce(plays, 0) + coalesce(skips, 0)) AS skip_share
FROM p FULL OUTER JOIN s ON p.listener_id = s.listener_id AND p.track_id = s.track_id
"""

HIGH_WATER_MARKS_SQL = """
SELECT listener_id, max(played_at) AS last_played_at, epoch_ms(max(played_at)) AS cursor_ms
FROM plays GROUP BY listener_id
"""

ALL_LISTENERS_TOP_ARTISTS_SQL = """
SELECT rn::INTEGER AS rank, artist_name, plays FROM (
  SELECT artist_name, plays, row_number() OVER (ORDER BY plays DESC, artist_name ASC NULLS LAST) AS rn
  FROM (SELECT artist_name, count(*) AS plays FROM plays GROUP BY 1))
WHERE rn <= 5
"""

PENDING_ARTIST_TRACKS_SQL = """
SELECT track_id, count(*) AS pending_plays FROM plays
WHERE primary_artist_id IS NULL AND track_id IS NOT NULL GROUP BY track_id
"""
