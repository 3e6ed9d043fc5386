"""Call a web service once per distinct key and land every attempt as api_responses rows.

Keys are deduplicated and hash-partitioned, and each partition calls the caller's
``fetch(key) -> (status, body, retry_after_s)`` in turn with a pause between calls,
so the request rate is ``partitions / delay_s`` at most. A 429 is retried once,
after ``retry_after_s`` (or the default wait). The result must be written before
it is used: recomputing the plan would call the service again. Where the answers
to some calls are the keys of others, each round is landed before the next begins.

A service that works from what it said before (to ask only for changes, or to replay
landed answers) is called as ``fetch(key, earlier)``. The earlier answers are joined to the
keys, so a task holds those of the keys it is calling and never a whole table of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.analytics import pending_artist_tracks
from encore.operators.popularity import stream_candidates, unfetched_tracks
from encore.plans.ingest import new_primary_artists
from encore.plans.storage import append, read_back, staging, write_new
from encore.sources.responses import newest_runs, resolve_lookups, song_id_lookup

Fetch = Callable[..., tuple]


def earlier_answers(responses: DataFrame, kind: str) -> DataFrame:
    """Per key of a kind, the first page's attempts in its newest landed run, in order: ``key`` and ``earlier``."""
    rows = newest_runs(responses.where((F.col("kind") == kind) & (F.col("page_no") == 0)))
    return rows.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("attempt", "status", "body"))).alias("earlier"))


def lookup_by_key(keys: DataFrame, kind: str, fetch: Fetch, run_id: int, partitions: int = 8,
                  delay_s: float = 0.2, default_retry_s: float = 10.0, retry: bool = True,
                  delay_after: Callable[[int, str | None], float] | None = None,
                  earlier: DataFrame | None = None) -> DataFrame:
    """One api_responses row per call attempt for every distinct key in ``keys.key``.

    A partition pauses for ``delay_s`` after each key, or for what ``delay_after`` makes of
    the key's last status and body. Without ``retry`` every answer is final. With ``earlier``
    (see ``earlier_answers``) each call also gets its key's list of (attempt, status, body).
    """
    distinct = keys.select(F.col("key").cast("string")).where(F.col("key").isNotNull()).distinct()
    asked = distinct if earlier is None else distinct.join(earlier, "key", "left")
    spread = asked.repartition(partitions, "key")
    names = schemas.API_RESPONSES.fieldNames()
    informed = earlier is not None

    def call_partition(batches):
        import time
        from datetime import datetime, timezone

        import pandas as pd

        for pdf in batches:
            out = []
            for i, key in enumerate(pdf["key"]):
                known = ()
                if informed:
                    landed = pdf["earlier"].iloc[i]
                    known = ([] if landed is None else [(a["attempt"], a["status"], a["body"]) for a in landed],)
                for attempt in (1, 2):
                    status, body, retry_after = fetch(key, *known)
                    out.append((run_id, kind, key, 0, attempt, int(status), body,
                                datetime.now(timezone.utc).replace(tzinfo=None)))
                    if not retry or status != 429 or attempt == 2:
                        break
                    time.sleep(retry_after if retry_after is not None else default_retry_s)
                time.sleep(delay_s if delay_after is None else delay_after(int(status), body))
            yield pd.DataFrame(out, columns=names)

    return spread.mapInPandas(call_partition, schema=schemas.API_RESPONSES)


def next_run_id(responses: DataFrame) -> int:
    """A run id above those of all landed responses."""
    return int(responses.agg(F.max("run_id")).first()[0] or 0) + 1


def pending_track_keys(plays: DataFrame, responses: DataFrame) -> DataFrame:
    """Tracks still missing a primary artist whose latest track lookup did not resolve."""
    resolved = resolve_lookups(responses, ["track"]).where(F.col("resolved")).select(F.col("key").alias("track_id"))
    return pending_artist_tracks(plays).join(resolved, "track_id", "left_anti").select(F.col("track_id").alias("key"))


def fetch_lookups(spark: SparkSession, plays: DataFrame, responses: DataFrame, fetch: Fetch, out_path: str,
                  partitions: int = 8, delay_s: float = 0.2, default_retry_s: float = 10.0) -> DataFrame:
    """Look up every pending track once in a new run and land the attempts at ``out_path``."""
    rows = lookup_by_key(pending_track_keys(plays, responses), "track", fetch, next_run_id(responses),
                         partitions=partitions, delay_s=delay_s, default_retry_s=default_retry_s)
    write_new(rows, out_path)
    return read_back(spark, out_path, schemas.API_RESPONSES)


def fetch_artist_genres(spark: SparkSession, plays: DataFrame, responses: DataFrame, fetch: Fetch, out_path: str,
                        partitions: int = 8, delay_s: float = 0.5, default_retry_s: float = 10.0,
                        with_earlier: bool = False) -> DataFrame:
    """Look up the first artist of every newly played item once in a new run and land the attempts at ``out_path``.

    ``with_earlier`` hands each call what ``responses`` holds for its key.
    """
    artists = new_primary_artists(responses, plays).select(F.col("artist_id").alias("key"))
    rows = lookup_by_key(artists, "artist", fetch, next_run_id(responses), partitions=partitions, delay_s=delay_s,
                         default_retry_s=default_retry_s, earlier=earlier_answers(responses, "artist") if with_earlier else None)
    write_new(rows, out_path)
    return read_back(spark, out_path, schemas.API_RESPONSES)


def fetch_stream_counts(spark: SparkSession, plays: DataFrame, playlist_tracks: DataFrame, stream_counts: DataFrame,
                        responses: DataFrame, fetch_song: Fetch, fetch_audience: Fetch, out_path: str, partitions: int = 8,
                        delay_s: float = 0.3, missing_delay_s: float = 0.5, with_earlier: bool = False) -> DataFrame:
    """Ask for the song id of every track without a stream count, then for the audience of each song found.

    The song ids are landed at ``out_path`` before the second round of calls begins. It reads its
    keys from there, so tracks that share a song lead to one call, and a lost executor never
    repeats the first round. Nothing is retried: what failed is still missing in the next run.
    ``with_earlier`` hands each call what ``responses`` holds for its key.
    """
    run_id = next_run_id(responses)
    tracks = unfetched_tracks(stream_candidates(plays, playlist_tracks), stream_counts).select(F.col("track_id").alias("key"))

    def pause(status: int, body: str | None) -> float:
        import json

        try:
            found = status == 200 and json.loads(body or "")["object"]["uuid"]
        except (ValueError, KeyError, TypeError):
            found = False
        return delay_s if found else missing_delay_s

    song_answers, audience_answers = (
        earlier_answers(responses, kind) if with_earlier else None for kind in ("song_id", "audience"))
    write_new(lookup_by_key(tracks, "song_id", fetch_song, run_id, partitions=partitions, retry=False, delay_after=pause,
                            earlier=song_answers), out_path)
    landed = read_back(spark, out_path, schemas.API_RESPONSES)
    songs = song_id_lookup(landed).where("usable").select(F.col("uuid").alias("key"))
    with staging(spark, "audience-answers") as answers:
        write_new(lookup_by_key(songs, "audience", fetch_audience, run_id, partitions=partitions, retry=False, delay_s=delay_s,
                                earlier=audience_answers), answers)
        append(read_back(spark, answers, schemas.API_RESPONSES), out_path)
    return read_back(spark, out_path, schemas.API_RESPONSES)
