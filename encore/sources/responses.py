"""Landed web-API responses (api_responses) turned into typed lookups and items.

Each web call attempt is one row (run_id, kind, key, page_no, attempt, status,
body). Later runs supersede earlier ones per (kind, key). A lookup resolves when
attempt 1 returned 200, or attempt 1 returned 429 and the single retry returned
200, and the body is well-formed JSON. Bodies are parsed with declared schemas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import columns as C

LOOKUP_KINDS = ("artist", "track", "song_id", "audience", "playlists")

# Minimal schema used only to decide whether a body is well-formed JSON.
_VALIDITY_SCHEMA = T.StructType([T.StructField(schemas.CORRUPT, T.StringType())])


def body_is_json(body: Column) -> Column:
    """True when the body text is well-formed JSON."""
    parsed = F.from_json(body, _VALIDITY_SCHEMA, {"mode": "PERMISSIVE",
                                                   "columnNameOfCorruptRecord": schemas.CORRUPT})
    return F.coalesce(parsed.isNotNull() & parsed[schemas.CORRUPT].isNull(), F.lit(False))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Rows of each (kind, key)'s highest run only; every recent poll is kept."""
    recent = responses.where(F.col("kind") == "recent")
    return newest_runs(responses.where(F.col("kind") != "recent")).unionByName(recent)


def newest_runs(rows: DataFrame) -> DataFrame:
    """Rows of each (kind, key)'s highest run.

    The highest run comes from a partially aggregated group-by and the rows are
    kept by a semi join, so a key repeated over very many runs is split by adaptive
    skew handling instead of being held whole by one window task.
    """
    latest = rows.groupBy("kind", "key").agg(F.max("run_id").alias("run_id"))
    return rows.join(latest, ["kind", "key", "run_id"], "left_semi").select(*rows.columns)


def current_calls(responses: DataFrame, kinds: Sequence[str], every_run: bool = False) -> DataFrame:
    """One row per (kind, key, page_no) of the key's highest run: the highest attempt.

    Adds ``first_status`` (status of attempt 1), ``retry_ok`` (the one-retry rule:
    200 at attempt 1, or 200 at attempt 2 after a 429) and ``valid_json``. Both
    steps partition on (kind, key, run_id), so the rows are shuffled once. With
    ``every_run`` each run of a key is kept and resolved on its own.
    """
    w_page = Window.partitionBy("kind", "key", "run_id", "page_no")
    rows = responses.where(F.col("kind").isin(list(kinds)))
    newest = rows if every_run else newest_runs(rows)
    staged = (
        newest.withColumn("first_status", F.max(F.when(F.col("attempt") == 1, F.col("status"))).over(w_page))
        .withColumn("_max_attempt", F.max("attempt").over(w_page))
        .where(F.col("attempt") == F.col("_max_attempt"))
    )
    retry_ok = (F.col("status") == 200) & (
        (F.col("attempt") == 1) | ((F.col("attempt") == 2) & (F.col("first_status") == 429))
    )
    return staged.select(
        "run_id", "kind", "key", "page_no", "attempt", "status", "first_status", "body", "received_at",
        F.coalesce(retry_ok, F.lit(False)).alias("retry_ok"),
        body_is_json(F.col("body")).alias("valid_json"),
    )


def resolve_lookups(responses: DataFrame, kinds: Sequence[str] = LOOKUP_KINDS) -> DataFrame:
    """Per (kind, key): the latest run, its final status, whether it resolved, and the good body."""
    calls = current_calls(responses, kinds).where(F.col("page_no") == 0)
    resolved = calls["retry_ok"] & calls["valid_json"]
    return calls.select(
        "kind", "key", "run_id", F.col("status").alias("final_status"),
        resolved.alias("resolved"), F.when(resolved, F.col("body")).alias("body"),
    )


def resolved_bodies(responses: DataFrame, kind: str, every_run: bool = False) -> DataFrame:
    """(key, run_id, received_at, parsed body) of the resolved lookups of one kind."""
    calls = current_calls(responses, [kind], every_run).where(
        (F.col("page_no") == 0) & F.col("retry_ok") & F.col("valid_json")
    )
    return calls.select("key", "run_id", "received_at", C.parse_body("body", kind).alias("b"))


def track_artist_catalog(responses: DataFrame) -> DataFrame:
    """Per resolved track lookup: first artist and all artist ids and names, comma-joined."""
    bodies = resolved_bodies(responses, "track")
    artists = F.col("b.artists")
    return bodies.select(
        F.col("key").alias("track_id"),
        C.first_of(artists, "id").alias("primary_artist_id"),
        C.first_of(artists, "name").alias("artist_name"),
        C.join_list(artists, "id").alias("artist_ids"),
        C.join_list(artists, "name").alias("artist_names"),
    )


def artist_genre_lookup(responses: DataFrame) -> DataFrame:
    """Per resolved artist lookup: genres comma-joined in order, '' when it has none."""
    bodies = resolved_bodies(responses, "artist")
    return bodies.select(F.col("key").alias("artist_id"), C.join_list(F.col("b.genres")).alias("genres"))


def song_id_lookup(responses: DataFrame) -> DataFrame:
    """Track id to the second provider's song uuid; status 200 of the latest attempt only."""
    calls = current_calls(responses, ["song_id"]).where(F.col("page_no") == 0)
    ok = (F.col("status") == 200) & F.col("valid_json")
    uuid = F.when(ok, C.parse_body("body", "song_id")["object"]["uuid"])
    return calls.select(
        F.col("key").alias("track_id"), "status", uuid.alias("uuid"),
    ).withColumn("usable", F.coalesce(F.col("uuid") != "", F.lit(False)))


def audience_counts(responses: DataFrame) -> DataFrame:
    """Per song uuid: items[0].plots[0].value of the latest attempt, by position; NULL otherwise."""
    calls = current_calls(responses, ["audience"]).where(F.col("page_no") == 0)
    ok = (F.col("status") == 200) & F.col("valid_json")
    parsed = C.parse_body("body", "audience")
    value = F.get(F.get(parsed["items"], 0)["plots"], 0)["value"]
    return calls.select(
        F.col("key").alias("uuid"), F.when(ok, value).cast("bigint").alias("stream_count"),
        "received_at",
    )


# ---- recently played ---------------------------------------------------------

RECENT_ITEM_COLUMNS = [
    "listener_id", "run_id", "pos", "played_at", "track_id", "track_name", "album_name",
    "release_date", "artist_ids", "artist_names", "primary_artist_id", "artist_name", "duration_s",
]


def recent_bodies(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantined): status-200 recent polls split by JSON validity."""
    polls = responses.where((F.col("kind") == "recent") & (F.col("status") == 200))
    parsed = polls.select("*", C.parse_body("body", "recent").alias("b"))
    good = parsed.where(C.is_valid_json(F.col("b")))
    bad = parsed.where(~C.is_valid_json(F.col("b"))).drop("b")
    return good, bad


def track_fields(track: Column) -> dict[str, Column]:
    """Stored columns derived from a TRACK struct, by name (lists comma-joined in order)."""
    artists = track["artists"]
    return {
        "track_id": track["id"],
        "track_name": track["name"],
        "album_name": track["album"]["name"],
        "release_date": track["album"]["release_date"],
        "artist_ids": C.join_list(artists, "id"),
        "artist_names": C.join_list(artists, "name"),
        "primary_artist_id": C.first_of(artists, "id"),
        "artist_name": C.first_of(artists, "name"),
        "duration_s": C.track_seconds(track["duration_ms"]),
    }


def recent_items_from(good: DataFrame) -> DataFrame:
    """One row per item with a non-NULL track, from parsed recent polls."""
    items = good.select(
        F.col("key").cast("bigint").alias("listener_id"), "run_id", "received_at",
        F.posexplode(F.col("b.items")).alias("pos", "item"),
    ).where(F.col("item.track").isNotNull())
    fields = track_fields(F.col("item.track"))
    return items.select(
        "listener_id", "run_id", F.col("pos").cast("int").alias("pos"),
        C.parse_ts(F.col("item.played_at")).alias("played_at"),
        *[fields[c].alias(c) for c in RECENT_ITEM_COLUMNS[4:]],
        "received_at",
    )


def recent_play_items(responses: DataFrame) -> DataFrame:
    """Every item of every well-formed recent poll (all runs), flattened, before any cursor."""
    good, _ = recent_bodies(responses)
    return recent_items_from(good).select(*RECENT_ITEM_COLUMNS)


# ---- playlists ---------------------------------------------------------------


def playlist_headers(responses: DataFrame, every_run: bool = False) -> DataFrame:
    """Playlists owned by each polled listener, from the latest resolved playlist-list response
    (or, with ``every_run``, from every run's resolved response)."""
    bodies = resolved_bodies(responses, "playlists", every_run)
    items = bodies.select("key", "run_id", "received_at", F.explode(F.col("b.items")).alias("p"))
    owned = items.where(F.col("p.owner.id") == F.col("key"))
    return owned.select(
        F.col("key").cast("bigint").alias("listener_id"),
        F.col("p.id").alias("playlist_id"), F.col("p.name").alias("playlist_name"),
        F.col("p.snapshot_id").alias("snapshot_id"), "run_id", "received_at",
    )


PAGE_ITEM_COLUMNS = ["playlist_id", "run_id", "pos", "complete", "item_null", "track_id", "added_at_text"]


def playlist_page_items(responses: DataFrame) -> DataFrame:
    """Concatenate each (playlist, run)'s pages from page 0, stopping at a failed or last page.

    Per (playlist, run) the page outcome is its highest attempt. Pages are taken in
    order up to (excluding) the first failed, malformed or missing page and up to
    (including) the first page whose ``next`` is NULL; ``complete`` says the last
    taken page was the final one. A playlist whose page 0 failed gives one row with
    NULL ``pos``. Carries the parsed ``item`` for callers that flatten tracks.
    """
    pages = responses.where(F.col("kind") == "playlist_page")
    w_attempt = Window.partitionBy("key", "run_id", "page_no")
    final = pages.withColumn("_max_attempt", F.max("attempt").over(w_attempt)).where(
        F.col("attempt") == F.col("_max_attempt")
    )
    parsed = final.select(
        F.col("key").alias("playlist_id"), "run_id", "page_no", "status", "received_at",
        C.parse_body("body", "playlist_page").alias("b"),
    )
    ok = (F.col("status") == 200) & C.is_valid_json(F.col("b"))
    w_run = Window.partitionBy("playlist_id", "run_id").orderBy("page_no")
    w_all = Window.partitionBy("playlist_id", "run_id")
    seq = parsed.withColumn("_ok", ok).withColumn("_rn", F.row_number().over(w_run) - 1)
    bad = (~F.col("_ok")) | (F.col("_rn") != F.col("page_no"))
    last = F.col("_ok") & F.col("b.next").isNull()
    seq = (
        seq.withColumn("_cut", F.min(F.when(bad, F.col("_rn"))).over(w_all))
        .withColumn("_last", F.min(F.when(last & ~bad, F.col("_rn"))).over(w_all))
    )
    big = F.lit(2**31 - 1)
    end = F.least(F.coalesce(F.col("_cut") - 1, big), F.coalesce(F.col("_last"), big))
    complete = F.col("_last").isNotNull() & (F.col("_cut").isNull() | (F.col("_last") < F.col("_cut")))
    seq = seq.withColumn("_complete", complete).withColumn("_taken", F.col("_rn") <= end)
    taken = seq.where(F.col("_taken")).withColumn("_n", F.coalesce(F.size(F.col("b.items")), F.lit(0)))
    taken = taken.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w_run.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    items = taken.select(
        "playlist_id", "run_id", "received_at", "_offset", F.col("_complete").alias("complete"),
        F.posexplode(F.col("b.items")).alias("_i", "it"),
    )
    rows = items.select(
        "playlist_id", "run_id", (F.col("_offset") + F.col("_i")).cast("int").alias("pos"), "complete",
        F.col("it.item").isNull().alias("item_null"), F.col("it.item.id").alias("track_id"),
        F.col("it.added_at").alias("added_at_text"), F.col("it.item").alias("item"), "received_at",
    )
    failed = (
        seq.where((F.col("_rn") == 0) & ~F.col("_taken"))
        .select(
            "playlist_id", "run_id", F.lit(None).cast("int").alias("pos"), F.lit(False).alias("complete"),
            F.lit(None).cast("boolean").alias("item_null"), F.lit(None).cast("string").alias("track_id"),
            F.lit(None).cast("string").alias("added_at_text"),
            F.lit(None).cast(schemas.TRACK).alias("item"), "received_at",
        )
    )
    return rows.unionByName(failed)


# ---- reference SQL (DuckDB) --------------------------------------------------

# Shared CTE text: highest run per (kind, key), highest attempt per page, retry rule, JSON validity.
CURRENT_CALLS_CTE = """
nr AS (
  SELECT * FROM (SELECT *, max(run_id) OVER (PARTITION BY kind, key) AS mr FROM api_responses) WHERE run_id = mr),
pa AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN status END) OVER (PARTITION BY kind, key, page_no) AS first_status,
         max(attempt) OVER (PARTITION BY kind, key, page_no) AS ma
  FROM nr),
cc AS (
  SELECT run_id, kind, key, page_no, attempt, status, first_status, body, received_at,
         coalesce(status = 200 AND (attempt = 1 OR (attempt = 2 AND first_status = 429)), false) AS retry_ok,
         coalesce(json_valid(body), false) AS valid_json
  FROM pa WHERE attempt = ma)
"""

RESOLVE_LOOKUPS_SQL = "WITH " + CURRENT_CALLS_CTE + """
SELECT kind, key, run_id, status AS final_status, retry_ok AND valid_json AS resolved,
       CASE WHEN retry_ok AND valid_json THEN body END AS body
FROM cc WHERE page_no = 0 AND kind IN ('artist', 'track', 'song_id', 'audience', 'playlists')
"""

LATEST_RESPONSES_SQL = """
SELECT run_id, kind, key, page_no, attempt, status, body, received_at FROM (
  SELECT *, max(run_id) OVER (PARTITION BY kind, key) AS mr FROM api_responses WHERE kind <> 'recent')
WHERE run_id = mr
UNION ALL
SELECT run_id, kind, key, page_no, attempt, status, body, received_at FROM api_responses WHERE kind = 'recent'
"""

TRACK_ARTIST_CATALOG_SQL = "WITH " + CURRENT_CALLS_CTE + """,
t AS (SELECT key, body::JSON AS j FROM cc WHERE kind = 'track' AND page_no = 0 AND retry_ok AND valid_json)
SELECT key AS track_id,
       j->'artists'->0->>'id' AS primary_artist_id,
       j->'artists'->0->>'name' AS artist_name,
       coalesce(array_to_string(list_transform(CAST(j->'artists' AS STRUCT(id VARCHAR, name VARCHAR)[]), lambda x: x.id), ','), '') AS artist_ids,
       coalesce(array_to_string(list_transform(CAST(j->'artists' AS STRUCT(id VARCHAR, name VARCHAR)[]), lambda x: x.name), ','), '') AS artist_names
FROM t
"""

ARTIST_GENRE_LOOKUP_SQL = "WITH " + CURRENT_CALLS_CTE + """
SELECT key AS artist_id, coalesce(array_to_string(CAST(body::JSON->'genres' AS VARCHAR[]), ','), '') AS genres
FROM cc WHERE kind = 'artist' AND page_no = 0 AND retry_ok AND valid_json
"""

SONG_ID_LOOKUP_SQL = "WITH " + CURRENT_CALLS_CTE + """
SELECT key AS track_id, status,
       CASE WHEN status = 200 AND valid_json THEN body::JSON->'object'->>'uuid' END AS uuid,
       coalesce(CASE WHEN status = 200 AND valid_json THEN body::JSON->'object'->>'uuid' END <> '', false) AS usable
FROM cc WHERE kind = 'song_id' AND page_no = 0
"""

AUDIENCE_COUNTS_SQL = "WITH " + CURRENT_CALLS_CTE + """
SELECT key AS uuid,
       CASE WHEN status = 200 AND valid_json
            THEN TRY_CAST(body::JSON->'items'->0->'plots'->0->>'value' AS BIGINT) END AS stream_count
FROM cc WHERE kind = 'audience' AND page_no = 0
"""

PLAYLIST_HEADERS_SQL = "WITH " + CURRENT_CALLS_CTE + """,
b AS (SELECT key, run_id, unnest(CAST(body::JSON->'items' AS JSON[])) AS p
      FROM cc WHERE kind = 'playlists' AND page_no = 0 AND retry_ok AND valid_json)
SELECT key::BIGINT AS listener_id, p->>'id' AS playlist_id, p->>'name' AS playlist_name,
       p->>'snapshot_id' AS snapshot_id, run_id
FROM b WHERE (p->'owner'->>'id') = key
"""

# Items of well-formed status-200 recent polls, one row per item with a non-NULL track.
RECENT_ITEMS_CTE = """
rp AS (SELECT run_id, key, body::JSON AS j FROM api_responses
       WHERE kind = 'recent' AND status = 200 AND coalesce(json_valid(body), false)),
ri AS (SELECT key::BIGINT AS listener_id, run_id, generate_subscripts(CAST(j->'items' AS JSON[]), 1) - 1 AS pos,
              unnest(CAST(j->'items' AS JSON[])) AS it FROM rp),
items AS (
  SELECT listener_id, run_id, pos::INTEGER AS pos, (it->>'played_at')::TIMESTAMPTZ AS played_at,
         it->'track'->>'id' AS track_id, it->'track'->>'name' AS track_name,
         it->'track'->'album'->>'name' AS album_name, it->'track'->'album'->>'release_date' AS release_date,
         coalesce(array_to_string(list_transform(CAST(it->'track'->'artists' AS STRUCT(id VARCHAR, name VARCHAR)[]), lambda x: x.id), ','), '') AS artist_ids,
         coalesce(array_to_string(list_transform(CAST(it->'track'->'artists' AS STRUCT(id VARCHAR, name VARCHAR)[]), lambda x: x.name), ','), '') AS artist_names,
         it->'track'->'artists'->0->>'id' AS primary_artist_id,
         it->'track'->'artists'->0->>'name' AS artist_name,
         printf('%.1f', coalesce((it->'track'->>'duration_ms')::BIGINT, 0) / 1000.0)::DOUBLE AS duration_s
  FROM ri WHERE json_type(it->'track') IS DISTINCT FROM 'NULL' AND (it->'track') IS NOT NULL)
"""

RECENT_PLAY_ITEMS_SQL = "WITH " + RECENT_ITEMS_CTE + "SELECT * FROM items"

# Page concatenation per (playlist, run): final attempt per page, stop at a failed, malformed or
# missing page, and after the first page whose next is NULL. One row per item (with its JSON).
PAGE_ITEMS_CTE = """
pg AS (SELECT * FROM (SELECT *, max(attempt) OVER (PARTITION BY key, run_id, page_no) AS ma
                      FROM api_responses WHERE kind = 'playlist_page') WHERE attempt = ma),
p2 AS (SELECT key AS playlist_id, run_id, page_no, received_at,
              coalesce(status = 200 AND json_valid(body), false) AS ok,
              CASE WHEN status = 200 AND coalesce(json_valid(body), false) THEN body::JSON END AS j,
              row_number() OVER (PARTITION BY key, run_id ORDER BY page_no) - 1 AS rn
       FROM pg),
p3 AS (SELECT *, (NOT ok OR rn <> page_no) AS bad, (ok AND j->>'next' IS NULL) AS last FROM p2),
p4 AS (SELECT *, min(CASE WHEN bad THEN rn END) OVER w AS cut,
              min(CASE WHEN last AND NOT bad THEN rn END) OVER w AS lst
       FROM p3 WINDOW w AS (PARTITION BY playlist_id, run_id)),
p5 AS (SELECT *, (lst IS NOT NULL AND (cut IS NULL OR lst < cut)) AS complete,
              rn <= least(coalesce(cut - 1, 2147483647), coalesce(lst, 2147483647)) AS taken FROM p4),
p6 AS (SELECT *, coalesce(sum(coalesce(json_array_length(j->'items'), 0)) OVER (
                   PARTITION BY playlist_id, run_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
       FROM p5 WHERE taken),
p7 AS (SELECT playlist_id, run_id, complete, off, generate_subscripts(CAST(j->'items' AS JSON[]), 1) - 1 AS i,
              unnest(CAST(j->'items' AS JSON[])) AS it FROM p6),
page_items AS (
  SELECT playlist_id, run_id, (off + i)::INTEGER AS pos, complete,
         ((it->'item') IS NULL OR json_type(it->'item') = 'NULL') AS item_null,
         it->'item'->>'id' AS track_id, it->>'added_at' AS added_at_text,
         CASE WHEN json_type(it->'item') = 'NULL' THEN NULL ELSE it->'item' END AS item
  FROM p7
  UNION ALL
  SELECT playlist_id, run_id, NULL, false, NULL, NULL, NULL, NULL FROM p5 WHERE rn = 0 AND NOT taken)
"""

PLAYLIST_PAGE_ITEMS_SQL = "WITH " + PAGE_ITEMS_CTE + """
SELECT playlist_id, run_id, pos, complete, item_null, track_id, added_at_text FROM page_items
"""
