"""Streaming ingest of landed recent-play polls and export files into the stored tables.

Each micro-batch is deduplicated on the event key (first arrival wins), compared
with the stored table re-read inside the batch (only inside the batch's time range,
so the Parquet scan skips the rest), and only new keys are appended.
A replayed batch therefore adds nothing, and a restart resumes after the last
committed batch from the checkpoint. There is no cursor and no watermark: an old
item whose key is new is still added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions import columns as C
from encore.operators.keyed import insert_if_absent, require_not_null, time_bounds
from encore.plans.history_load import load_history
from encore.plans.ingest import first_arrival
from encore.plans.storage import append_events, is_month_partitioned
from encore.sources import responses as R
from encore.sources.tables import scan_table
from encore.streaming.common import run_batches


def recent_rows(batch: DataFrame) -> DataFrame:
    """Plays rows of the recent items in one micro-batch (genres left open)."""
    good, _ = R.recent_bodies(batch)
    items = first_arrival(R.recent_items_from(good))
    return items.select(
        "listener_id", "played_at", "track_id", "track_name", "album_name", "release_date",
        "artist_ids", "artist_names", "primary_artist_id", "artist_name",
        C.typed_null("string").alias("artist_genres"), "duration_s",
        C.typed_null("int").alias("ms_played"), C.typed_null("string").alias("platform"),
        C.typed_null("string").alias("conn_country"),
    )


def apply_recent_batch(spark: SparkSession, batch: DataFrame, plays_path: str, batch_id: int = 0) -> None:
    """Append the new keys of one batch of landed responses to plays (idempotent: a replay adds nothing)."""
    rows = recent_rows(batch.where(F.col("kind") == "recent")).persist()
    try:
        stored = scan_table(spark, plays_path, schemas.PLAYS)
        new = insert_if_absent(stored, rows, schemas.EVENT_KEY, within=time_bounds(rows))
        require_not_null(new, schemas.EVENT_KEY, f"recent stream batch {batch_id}")
        append_events(new, plays_path, is_month_partitioned(stored))
    finally:
        rows.unpersist()


def start_recent_plays(spark: SparkSession, responses_stream: DataFrame, plays_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append new keys of landed recent polls to the stored plays table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_recent_batch(spark, batch, plays_path, batch_id)

    return run_batches(responses_stream.where(F.col("kind") == "recent"), handle, checkpoint, available_now)


def apply_history_batch(spark: SparkSession, batch: DataFrame, plays_path: str, skips_path: str,
                        plays_base: str | None = None, skips_base: str | None = None) -> None:
    """Append the new plays and skips of one batch of export records (idempotent: a replay adds nothing).

    A batch is loaded like a whole export: its records are shuffled once, and both appends read the staged result.
    """
    load_history(spark, batch, plays_path, skips_path, plays_base=plays_base, skips_base=skips_base)


def start_history_load(spark: SparkSession, history_stream: DataFrame, plays_path: str, skips_path: str,
                       checkpoint: str, available_now: bool = True, plays_base: str | None = None,
                       skips_base: str | None = None) -> StreamingQuery:
    """Append new plays and skips of landed export records; same result as one batch load.

    Keys under the bases, which are only read, count as stored too.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_history_batch(spark, batch, plays_path, skips_path, plays_base, skips_base)

    return run_batches(history_stream, handle, checkpoint, available_now)
