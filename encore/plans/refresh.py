"""Bring all stored tables up to date in one run, with one commit over the five of them.

The jobs run in the order in which they feed each other: exported history, recent plays,
artist backfill, playlist sync, stream counts. Each reads the tables as those before it left
them. Everything is written to the folder of a new version, which counts only once a marker is
written last. Readers open the newest committed version, so they never see half a refresh, and
a run that was stopped leaves the old one in place. Running again on the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.keyed import artists_to_fill, backfill_artists
from encore.plans.history_load import load_history
from encore.plans.ingest import ingest_recent
from encore.plans.playlist_sync import sync_playlists
from encore.plans.storage import read_back, stored_table, write_new
from encore.plans.stream_counts import collect_stream_counts
from encore.session import work_path
from encore.sources.responses import track_artist_catalog
from encore.sources.tables import Tables, table_path
from encore.streaming import versions

STORED = ("plays", "past_skips", "playlist_tracks", "playlist_snapshots", "stream_counts")
REPORT = "table_name string, rows_before long, rows_added long, rows_removed long, rows_changed long, rows_after long"


def current_folder(spark: SparkSession, state_dir: str, initial: str) -> str:
    """The folder of the newest committed version of the stored tables, or ``initial`` before the first refresh."""
    return versions.latest(spark, state_dir) or initial


def refresh(spark: SparkSession, state_dir: str, initial: str, raw: DataFrame, responses: DataFrame,
            now: Column | None = None) -> DataFrame:
    """Write the next version of all five tables under ``state_dir``; returns what changed in each.

    ``initial`` is the folder of tables to start from when ``state_dir`` has no version yet; it is only read.
    """
    now = F.current_timestamp() if now is None else now
    done = versions.committed_versions(spark, state_dir)
    old = Tables(spark, current_folder(spark, state_dir, initial))
    folder = versions.new_version(state_dir, done[-1][0] + 1 if done else 0)
    added = {name: work_path(spark, f"{name}-added") for name in ("plays", "past_skips", "stream_counts")}
    catalog = track_artist_catalog(responses)

    def grown(name: str) -> DataFrame:
        return stored_table(spark, added[name], schemas.TABLES[name], old.path(name))

    def write(name: str, rows: DataFrame) -> None:
        write_new(rows.select(*schemas.TABLES[name].fieldNames()), table_path(folder, name))

    load_history(spark, raw, added["plays"], added["past_skips"], plays_base=old.path("plays"), skips_base=old.path("past_skips"))
    write("past_skips", grown("past_skips"))
    ingest_recent(spark, responses, added["plays"], work_path(spark, "recent-staging"), work_path(spark, "recent-quarantine"),
                  plays_base=old.path("plays"))
    write("plays", backfill_artists(grown("plays"), catalog))
    sync_playlists(spark, responses, old.path("playlist_snapshots"), old.path("playlist_tracks"),
                   table_path(folder, "playlist_snapshots"), table_path(folder, "playlist_tracks"), now=now)
    new = Tables(spark, folder)
    collect_stream_counts(spark, new.plays, new.playlist_tracks, responses, added["stream_counts"], work_path(spark, "counts-staging"),
                          now=now, counts_base=old.path("stream_counts"))
    write("stream_counts", grown("stream_counts"))
    report = _report(spark, old, new, added, catalog)
    versions.commit(spark, folder)
    return report


def _report(spark: SparkSession, old: Tables, new: Tables, added: dict[str, str], catalog: DataFrame) -> DataFrame:
    before = old.playlist_snapshots.select("playlist_id", F.col("snapshot_id").alias("before"), F.lit(True).alias("stored"))
    moved = new.playlist_snapshots.join(before, "playlist_id", "left").where(
        F.col("stored").isNull() | ~F.col("before").eqNullSafe(F.col("snapshot_id"))).select("playlist_id", "stored")
    entries = lambda tables: tables.playlist_tracks.join(moved, "playlist_id", "left_semi").count()
    changes = {
        "plays": (read_back(spark, added["plays"], schemas.PLAYS).count(), 0, artists_to_fill(old.plays, catalog).count()),
        "past_skips": (read_back(spark, added["past_skips"], schemas.PAST_SKIPS).count(), 0, 0),
        "playlist_tracks": (entries(new), entries(old), 0),
        "playlist_snapshots": (moved.where("stored IS NULL").count(), 0, moved.where("stored").count()),
        "stream_counts": (read_back(spark, added["stream_counts"], schemas.STREAM_COUNTS).count(), 0, 0),
    }
    count = lambda tables, name: getattr(tables, name).count()
    return spark.createDataFrame([(name, count(old, name), *changes[name], count(new, name)) for name in STORED], REPORT)
