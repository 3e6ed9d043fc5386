"""Fetch-once global popularity: one stream_counts row per candidate track not yet stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import popularity as P
from encore.plans.storage import append, read_back, stored_table, write_new
from encore.sources import responses as R


def lookups_for(unfetched: DataFrame, responses: DataFrame) -> DataFrame:
    """Two-hop lookup (track -> song uuid -> count) for the unfetched tracks."""
    return P.stream_count_lookups(unfetched, R.song_id_lookup(responses), R.audience_counts(responses))


def collect_stream_counts(spark: SparkSession, plays: DataFrame, playlist_tracks: DataFrame,
                          responses: DataFrame, counts_path: str, staging_path: str,
                          now: Column | None = None, excluded_size: int = 100,
                          counts_base: str | None = None) -> DataFrame:
    """Append rows for unfetched candidates to stream_counts; returns the appended rows.

    A stored track id is never looked up again, even when its count was NULL; a
    track without a usable song uuid gets no row and is retried on a later run. Rows
    under ``counts_base``, which is only read, count as stored too.
    """
    now = F.current_timestamp() if now is None else now
    stored = stored_table(spark, counts_path, schemas.STREAM_COUNTS, counts_base)
    unfetched = P.unfetched_tracks(P.stream_candidates(plays, playlist_tracks, excluded_size), stored)
    rows = P.stream_count_rows(unfetched, lookups_for(unfetched, responses), now)
    write_new(rows, staging_path)
    staged = read_back(spark, staging_path, schemas.STREAM_COUNTS)
    append(staged, counts_path)
    return staged


def _lookup_ctes() -> str:
    """CTEs shared by the collection SQL: unfetched candidates, song uuids and audience counts."""
    from encore.sources.responses import CURRENT_CALLS_CTE

    return "WITH " + CURRENT_CALLS_CTE + f""",
cand AS ({P.STREAM_CANDIDATES_SQL}),
unf AS (SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM stream_counts s WHERE s.track_id = c.track_id)),
song AS (SELECT key AS track_id, received_at AS song_at,
                CASE WHEN status = 200 AND valid_json THEN body::JSON->'object'->>'uuid' END AS uuid
         FROM cc WHERE kind = 'song_id' AND page_no = 0),
aud AS (SELECT key AS uuid, received_at AS aud_at,
               CASE WHEN status = 200 AND valid_json
                    THEN TRY_CAST(body::JSON->'items'->0->'plots'->0->>'value' AS BIGINT) END AS stream_count
        FROM cc WHERE kind = 'audience' AND page_no = 0)
"""


_LOOKUP_JOIN = """
FROM unf u JOIN song s ON s.track_id = u.track_id AND s.uuid IS NOT NULL AND s.uuid <> ''
LEFT JOIN aud a ON a.uuid = s.uuid
"""


def _collect_sql(fetched_at: str) -> str:
    return _lookup_ctes() + f"""
SELECT u.track_id, u.track_name, u.artist_names, s.uuid AS chart_uuid, a.stream_count, {fetched_at} AS fetched_at
""" + _LOOKUP_JOIN


# Reference SQL (DuckDB) for one collection run stamped at a fixed instant.
COLLECT_STREAM_COUNTS_SQL = _collect_sql("TIMESTAMPTZ '2027-01-01 00:00:00+00'")
# The same rows stamped with the landing time of the audience (or song-id) response.
COLLECT_STREAM_COUNTS_AS_LANDED_SQL = _collect_sql("coalesce(a.aud_at, s.song_at)")
# The two-hop lookup alone, one row per unfetched track with a usable uuid.
STREAM_COUNT_LOOKUPS_SQL = _lookup_ctes() + "SELECT DISTINCT u.track_id, s.uuid, a.stream_count" + _LOOKUP_JOIN
