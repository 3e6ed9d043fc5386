"""Streaming playlist sync: landed playlist-list and page responses applied run by run.

A run's header and pages land together. Each micro-batch applies its runs in
run_id order against the state left by earlier batches, by the batch sync rules
with ``last_updated`` = the header's ``received_at`` (``plan_sync_runs`` resolves
the run order with a window, not a loop).

The state is a log. A batch adds the snapshots and entries of the playlists it synced, and
nothing if there are none; what it adds to a playlist replaces all earlier entries of it. After
``COMPACT_EVERY`` such additions the next one is a full copy of both tables, so readers open a
bounded number of folders. Entries are written before snapshots, and the pair is committed as one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.plans.playlist_sync import plan_sync_runs
from encore.plans.storage import write_new
from encore.sources import responses as R
from encore.sources.tables import scan_table
from encore.streaming import versions
from encore.streaming.common import run_batches

PLAYLIST_KINDS = ("playlists", "playlist_page")
#: Additions after which both tables are written in full again.
COMPACT_EVERY = 20


def _log(spark: SparkSession, state_dir: str, before: int | None = None) -> list[tuple[int, str]]:
    """(batch, folder) of the newest full copy and the additions since, oldest first; a repeated batch counts once."""
    done = {batch: folder for batch, folder in versions.committed_versions(spark, state_dir) if before is None or batch < before}
    full = max((batch for batch, folder in done.items() if versions.is_full(folder)), default=-1)
    return sorted((batch, folder) for batch, folder in done.items() if batch >= full)


def _current(spark: SparkSession, log: list[tuple[int, str]], name: str, initial: str) -> DataFrame:
    """A table as the log leaves it: for each playlist the rows of the last addition that synced it."""
    schema = schemas.TABLES[name]
    start, added = (log[0][1], log[1:]) if log and versions.is_full(log[0][1]) else (None, log)
    base = scan_table(spark, f"{start}/{name}" if start else initial, schema).select(*schema.fieldNames())
    if not added:
        return base
    read = lambda table: reduce(DataFrame.unionByName, (
        scan_table(spark, f"{folder}/{table}", schemas.TABLES[table]).select(*schemas.TABLES[table].fieldNames(), F.lit(batch).alias("_batch"))
        for batch, folder in added))
    last = read("playlist_snapshots").groupBy("playlist_id").agg(F.max("_batch").alias("_batch"))
    newest = read(name).join(last, ["playlist_id", "_batch"], "left_semi").drop("_batch")
    return base.join(last, "playlist_id", "left_anti").unionByName(newest)


def start_playlist_sync(spark: SparkSession, responses_stream: DataFrame, state_dir: str,
                        initial_snapshots: str, initial_tracks: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep playlist_snapshots and playlist_tracks current as responses land.

    Versions that this query wrote are removed once two newer full copies exist, so a reader
    that has just opened one can finish.
    """
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("kind").isin(*PLAYLIST_KINDS))
        log = _log(spark, state_dir, before=batch_id)
        snapshots = _current(spark, log, "playlist_snapshots", initial_snapshots)
        # Parsed once per batch: both table writes read the headers and pages.
        headers = R.playlist_headers(rows, every_run=True).persist()
        pages = R.playlist_page_items(rows).persist()
        try:
            plan = plan_sync_runs(headers, pages, snapshots, _current(spark, log, "playlist_tracks", initial_tracks))
            if plan.synced.isEmpty():
                return
            full = len(log) >= COMPACT_EVERY
            folder = versions.new_version(state_dir, batch_id, full)
            tracks = plan.next_tracks if full else plan.fresh
            write_new(tracks.select(*schemas.PLAYLIST_TRACKS.fieldNames()), f"{folder}/playlist_tracks")
            changed = plan.next_snapshots if full else plan.next_snapshots.join(plan.synced, "playlist_id", "left_semi")
            write_new(changed.select(*schemas.PLAYLIST_SNAPSHOTS.fieldNames()), f"{folder}/playlist_snapshots")
            versions.commit(spark, folder)
            made.append(folder)
            copies = [i for i, own in enumerate(made) if versions.is_full(own)]
            if full and len(copies) > 1:
                for old in made[: copies[-2]]:
                    versions.remove(spark, old)
                del made[: copies[-2]]
        finally:
            headers.unpersist()
            pages.unpersist()

    return run_batches(responses_stream, handle, checkpoint, available_now)


def current_snapshots(spark: SparkSession, state_dir: str, initial_snapshots: str) -> DataFrame:
    return _current(spark, _log(spark, state_dir), "playlist_snapshots", initial_snapshots)


def current_tracks(spark: SparkSession, state_dir: str, initial_tracks: str) -> DataFrame:
    return _current(spark, _log(spark, state_dir), "playlist_tracks", initial_tracks)
