"""Declared schemas of every stored table, input and landed response body.

Nothing is inferred: tables are read with these schemas and JSON bodies are
parsed with them, so a malformed input is detected rather than silently typed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One record of an account's exported listening history, with its source order.
HISTORY_RAW = _struct(
    ("listener_id", L), ("src_file", S), ("src_pos", I), ("ts", S), ("platform", S),
    ("ms_played", I), ("conn_country", S), ("ip_addr", S),
    ("master_metadata_track_name", S), ("master_metadata_album_artist_name", S),
    ("master_metadata_album_album_name", S), ("track_uri", S), ("episode_name", S),
    ("episode_show_name", S), ("episode_uri", S), ("audiobook_title", S), ("audiobook_uri", S),
    ("audiobook_chapter_uri", S), ("audiobook_chapter_title", S), ("reason_start", S),
    ("reason_end", S), ("shuffle", B), ("skipped", B), ("offline", B),
    ("offline_timestamp", L), ("incognito_mode", B),
)

# The fields the history loader reads from an export record (one element of a file's JSON array).
EXPORT_RECORD = _struct(
    ("ts", S), ("platform", S), ("ms_played", I), ("conn_country", S),
    ("master_metadata_track_name", S), ("master_metadata_album_artist_name", S),
    ("master_metadata_album_album_name", S), ("track_uri", S), ("episode_uri", S),
    ("audiobook_uri", S), ("reason_start", S), ("reason_end", S), ("shuffle", B),
    ("skipped", B), ("offline", B), ("incognito_mode", B),
)

# One landed web call attempt.
API_RESPONSES = _struct(
    ("run_id", L), ("kind", S), ("key", S), ("page_no", I), ("attempt", I),
    ("status", I), ("body", S), ("received_at", TS),
)

PLAYS = _struct(
    ("listener_id", L), ("played_at", TS), ("track_id", S), ("track_name", S),
    ("album_name", S), ("release_date", S), ("artist_ids", S), ("artist_names", S),
    ("primary_artist_id", S), ("artist_name", S), ("artist_genres", S),
    ("duration_s", D), ("ms_played", I), ("platform", S), ("conn_country", S),
)

PAST_SKIPS = _struct(
    ("listener_id", L), ("played_at", TS), ("track_id", S), ("track_name", S),
    ("artist_names", S), ("album_name", S), ("ms_played", I), ("platform", S),
    ("conn_country", S), ("reason_start", S), ("reason_end", S), ("shuffle", B),
    ("offline", B), ("incognito_mode", B),
)

PLAYLIST_TRACKS = _struct(
    ("playlist_id", S), ("playlist_name", S), ("added_at", TS), ("track_id", S),
    ("track_name", S), ("duration_s", D), ("album_name", S), ("release_date", S),
    ("artist_ids", S), ("artist_names", S), ("primary_artist_id", S),
    ("artist_name", S), ("artist_genres", S),
)

PLAYLIST_SNAPSHOTS = _struct(
    ("playlist_id", S), ("playlist_name", S), ("snapshot_id", S), ("last_updated", TS),
)

STREAM_COUNTS = _struct(
    ("track_id", S), ("track_name", S), ("artist_names", S), ("chart_uuid", S),
    ("stream_count", L), ("fetched_at", TS),
)

TABLES = {
    "history_raw": HISTORY_RAW,
    "api_responses": API_RESPONSES,
    "plays": PLAYS,
    "past_skips": PAST_SKIPS,
    "playlist_tracks": PLAYLIST_TRACKS,
    "playlist_snapshots": PLAYLIST_SNAPSHOTS,
    "stream_counts": STREAM_COUNTS,
}

# Event-table keys: a listen is one (listener, instant, track).
EVENT_KEY = ["listener_id", "played_at", "track_id"]

# Optional folder partitioning of event tables: the UTC month of played_at as 'yyyy-MM'.
EVENT_PARTITION = "played_month"

# ---- landed response bodies -------------------------------------------------
# Every body schema carries _corrupt_record so that bodies that are not valid
# JSON (truncated text, HTML error pages) can be told apart from valid ones.
CORRUPT = "_corrupt_record"

ARTIST_REF = _struct(("id", S), ("name", S))
TRACK = _struct(
    ("id", S), ("name", S), ("duration_ms", L), ("explicit", B),
    ("album", _struct(("name", S), ("release_date", S), ("album_type", S))),
    ("artists", T.ArrayType(ARTIST_REF)),
)

RECENT_BODY = _struct(
    ("items", T.ArrayType(_struct(("played_at", S), ("track", TRACK)))), (CORRUPT, S),
)
ARTIST_BODY = _struct(
    ("id", S), ("name", S), ("genres", T.ArrayType(S)), ("popularity", L), (CORRUPT, S),
)
TRACK_BODY = _struct(*[(f.name, f.dataType) for f in TRACK.fields], (CORRUPT, S))
PLAYLISTS_BODY = _struct(
    ("items", T.ArrayType(_struct(
        ("id", S), ("name", S), ("snapshot_id", S), ("owner", _struct(("id", S), ("display_name", S))),
    ))),
    (CORRUPT, S),
)
PLAYLIST_PAGE_BODY = _struct(
    ("items", T.ArrayType(_struct(("added_at", S), ("item", TRACK)))),
    ("next", S), ("offset", L), (CORRUPT, S),
)
SONG_ID_BODY = _struct(("object", _struct(("uuid", S), ("name", S))), (CORRUPT, S))
AUDIENCE_BODY = _struct(
    ("items", T.ArrayType(_struct(
        ("platform", S), ("plots", T.ArrayType(_struct(("date", S), ("value", L)))),
    ))),
    (CORRUPT, S),
)

BODY_SCHEMAS = {
    "recent": RECENT_BODY,
    "artist": ARTIST_BODY,
    "track": TRACK_BODY,
    "playlists": PLAYLISTS_BODY,
    "playlist_page": PLAYLIST_PAGE_BODY,
    "song_id": SONG_ID_BODY,
    "audience": AUDIENCE_BODY,
}
