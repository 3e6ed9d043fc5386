"""Resumable backfills of stored plays: artists from track lookups, genres from artist lookups.

The next plays table goes to a new location. Where the stored table has month folders, only
months in which an answer fills a row are written there, as a layer over the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.operators.keyed import artists_to_fill, backfill_artists, backfill_genres, genres_to_fill
from encore.plans.storage import by_month, in_months, is_month_partitioned, read_back, read_layers, write_new
from encore.sources.responses import artist_genre_lookup, track_artist_catalog

Step = Callable[[DataFrame, DataFrame], DataFrame]


def _fill(spark: SparkSession, plays_path: str | Sequence[str], answers: DataFrame, next_plays_path: str,
          fill: Step, to_fill: Step) -> DataFrame:
    layers = [plays_path] if isinstance(plays_path, str) else list(plays_path)
    names = schemas.PLAYS.fieldNames()
    plays = read_layers(spark, layers, schemas.PLAYS)
    if not is_month_partitioned(plays):
        write_new(fill(plays, answers).select(*names), next_plays_path)
        return read_back(spark, next_plays_path, schemas.PLAYS)
    touched = to_fill(plays, answers).select(schemas.EVENT_PARTITION).distinct()
    months = [row[0] for row in touched.collect()]  # one row per month at most
    if months:
        rows = fill(plays.where(in_months(months)), answers).select(*names)
        by_month(rows).write.mode("errorifexists").partitionBy(schemas.EVENT_PARTITION).parquet(next_plays_path)
    return read_layers(spark, [*layers, next_plays_path], schemas.PLAYS).select(*names)


def backfill(spark: SparkSession, plays_path: str | Sequence[str], responses: DataFrame, next_plays_path: str) -> DataFrame:
    """Fill the artists of pending plays whose track resolved; returns the next plays table.

    Rows stay pending when the lookup failed or listed no artists, so a later run
    with newer lookups resumes where this one stopped; rerunning changes nothing.
    ``plays_path`` may list the layers of a table in month folders, oldest first. Its next
    state is then those layers and ``next_plays_path``, which has only the months that
    changed, and is not written if none did (see ``storage.read_layers``).
    """
    return _fill(spark, plays_path, track_artist_catalog(responses), next_plays_path, backfill_artists, artists_to_fill)


def fill_genres(spark: SparkSession, plays_path: str | Sequence[str], responses: DataFrame, next_plays_path: str) -> DataFrame:
    """Fill the genres of plays that have a primary artist but no genres yet; layers as in ``backfill``."""
    return _fill(spark, plays_path, artist_genre_lookup(responses), next_plays_path, backfill_genres, genres_to_fill)


def _backfill_sql() -> str:
    from encore.sources.responses import TRACK_ARTIST_CATALOG_SQL

    cols = {c: f"CASE WHEN c.track_id IS NOT NULL THEN c.{c} ELSE p.{c} END AS {c}"
            for c in ("artist_ids", "artist_names", "primary_artist_id", "artist_name")}
    select = ", ".join(cols.get(c, f"p.{c}") for c in schemas.PLAYS.fieldNames())
    return f"""
WITH cat AS ({TRACK_ARTIST_CATALOG_SQL})
SELECT {select}
FROM plays p LEFT JOIN cat c ON c.track_id = p.track_id AND p.primary_artist_id IS NULL
"""


# Reference SQL (DuckDB): the plays table after one backfill.
BACKFILL_ARTISTS_SQL = _backfill_sql()


def _genres_sql() -> str:
    from encore.sources.responses import ARTIST_GENRE_LOOKUP_SQL

    return f"""
WITH g AS ({ARTIST_GENRE_LOOKUP_SQL})
SELECT p.* REPLACE (CASE WHEN p.artist_genres IS NULL THEN g.genres ELSE p.artist_genres END AS artist_genres)
FROM plays p LEFT JOIN g ON g.artist_id = p.primary_artist_id
"""


# Reference SQL (DuckDB): the plays table after one backfill of genres.
BACKFILL_GENRES_SQL = _genres_sql()
