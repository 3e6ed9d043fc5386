"""Export history: raw JSON export files and the typed, source-ordered record table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import columns as C

# Export files are named Streaming_History_Audio_<years>_<n>.json; video files do not match.
AUDIO_EXPORT_GLOB = "Streaming_History_Audio_*.json"

# Columns of a typed export record (see parse_history_export).
PARSED_COLUMNS = [
    "listener_id", "src_file", "src_pos", "played_at", "kind", "track_id", "track_name",
    "album_artist", "album_name", "ms_played", "platform", "conn_country", "reason_start",
    "reason_end", "shuffle", "skipped", "offline", "incognito_mode",
]


def scan_export_files(spark: SparkSession, path: str, glob: str = AUDIO_EXPORT_GLOB,
                      recursive: bool = True) -> DataFrame:
    """Read raw export files (one JSON array per file) into history_raw-shaped rows.

    Each file is one task (a JSON array cannot be split); ``src_pos`` is the
    element's index in its file and ``listener_id`` is taken from the parent folder
    (``exports/<listener>/...``). A file that is not a valid array fails the job.
    """
    files = (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower())
        .text(path, wholetext=True)
        .select(F.col("value"), F.col("_metadata.file_path").alias("src_file"))
    )
    records = F.from_json("value", T.ArrayType(schemas.EXPORT_RECORD), {"mode": "FAILFAST"})
    exploded = files.select("src_file", F.posexplode(records).alias("src_pos", "r"))
    listener = F.regexp_extract("src_file", r"/([0-9]+)/[^/]+$", 1)
    return exploded.select(
        F.when(listener != "", listener.cast("bigint")).alias("listener_id"),
        "src_file", F.col("src_pos").cast("int").alias("src_pos"), "r.*",
    )


def track_kind(track_uri, episode_uri, audiobook_uri):
    """Kind of an export record: track, episode, audiobook or other."""
    return (
        F.when(C.is_track_uri(track_uri), "track")
        .when(episode_uri.isNotNull(), "episode")
        .when(audiobook_uri.isNotNull(), "audiobook")
        .otherwise("other")
    )


def parse_records(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed export records: instant, kind, track id and source order.

    ``strict`` parses ``ts`` with ANSI semantics (a malformed value fails the job);
    otherwise a malformed value gives a NULL ``played_at`` for the caller to quarantine.
    """
    parse = C.parse_ts if strict else C.parse_ts_lenient
    return raw.select(
        "listener_id", "src_file", "src_pos",
        parse("ts").alias("played_at"),
        track_kind(F.col("track_uri"), F.col("episode_uri"), F.col("audiobook_uri")).alias("kind"),
        F.when(C.is_track_uri("track_uri"), C.uri_to_id("track_uri")).alias("track_id"),
        F.col("master_metadata_track_name").alias("track_name"),
        F.col("master_metadata_album_artist_name").alias("album_artist"),
        F.col("master_metadata_album_album_name").alias("album_name"),
        "ms_played", "platform", "conn_country", "reason_start", "reason_end",
        "shuffle", "skipped", "offline", "incognito_mode",
        F.col("ts").alias("_ts_text"),
    )


def parse_history_export(raw: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Export records as typed rows, one per record; rows whose ts does not parse are quarantined.

    Quarantined rows (raw ts text plus source order) are written to ``quarantine_path``
    when one is given. Order inside a file is ``src_pos``, never ``ts``.
    """
    parsed = parse_records(raw, strict=False)
    bad = parsed.where(F.col("played_at").isNull())
    if quarantine_path is not None:
        bad.select("listener_id", "src_file", "src_pos", F.col("_ts_text").alias("ts")) \
            .write.mode("overwrite").parquet(quarantine_path)
    return parsed.where(F.col("played_at").isNotNull()).select(*PARSED_COLUMNS)


PARSE_HISTORY_EXPORT_SQL = """
SELECT listener_id, src_file, src_pos, try_cast(ts AS TIMESTAMPTZ) AS played_at,
       CASE WHEN starts_with(track_uri, 'music:track:') THEN 'track' WHEN episode_uri IS NOT NULL THEN 'episode'
            WHEN audiobook_uri IS NOT NULL THEN 'audiobook' ELSE 'other' END AS kind,
       CASE WHEN starts_with(track_uri, 'music:track:') THEN regexp_extract(track_uri, '[^:]*$') END AS track_id,
       master_metadata_track_name AS track_name, master_metadata_album_artist_name AS album_artist,
       master_metadata_album_album_name AS album_name, ms_played, platform, conn_country, reason_start, reason_end,
       shuffle, skipped, offline, incognito_mode
FROM history_raw WHERE try_cast(ts AS TIMESTAMPTZ) IS NOT NULL
"""
