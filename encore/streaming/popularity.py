"""Streaming stream-count collection: song-id and audience responses applied as they land.

Candidates (distinct played or playlisted tracks) are materialised once by the
caller. The two responses of a track may land in any order and any number of batches
apart, so landed responses are kept beside the checkpoint, one folder for each batch,
and joined across batches. A track is stored once both have landed: one row per
candidate spelling, stamped with the audience response's ``received_at``. A song id whose
audience never lands waits until ``store_unanswered`` gives it a NULL count. A stored
track id is never added again, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.operators.popularity import CANDIDATE_COLUMNS, unfetched_tracks
from encore.plans.storage import append
from encore.sources import responses as R
from encore.sources.tables import scan_table
from encore.streaming.common import run_batches


#: What makes two landed responses copies of each other.
RESPONSE_KEY = ["run_id", "kind", "key", "page_no", "attempt"]


def landed_rows(rows: DataFrame, candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """stream_counts rows for the unfetched candidates whose song id is in ``rows``, and ``answered``: is the audience too."""
    rows = rows.dropDuplicates(RESPONSE_KEY)
    songs = R.song_id_lookup(rows).where(F.col("usable")).join(
        R.current_calls(rows, ["song_id"]).where(F.col("page_no") == 0)
        .select(F.col("key").alias("track_id"), F.col("received_at").alias("_song_at")), "track_id")
    audience = R.audience_counts(rows).select("uuid", "stream_count", F.col("received_at").alias("_aud_at"))
    todo = unfetched_tracks(candidates, stored)
    return todo.join(songs.select("track_id", "uuid", "_song_at"), "track_id").join(audience, "uuid", "left").select(
        *CANDIDATE_COLUMNS, F.col("uuid").alias("chart_uuid"), "stream_count",
        F.coalesce("_aud_at", "_song_at").alias("fetched_at"), F.col("_aud_at").isNotNull().alias("answered"),
    )


def _waiting(spark: SparkSession, candidates_path: str, counts_path: str, checkpoint: str) -> DataFrame:
    landed = spark.read.schema(schemas.API_RESPONSES).parquet(_landed_path(checkpoint))
    stored = scan_table(spark, counts_path, schemas.STREAM_COUNTS)
    return landed_rows(landed, spark.read.parquet(candidates_path), stored)


def _landed_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/landed-responses"


def start_stream_counts(spark: SparkSession, responses_stream: DataFrame, candidates_path: str,
                        counts_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream-count rows of every track whose song-id and audience responses have both landed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("kind").isin("song_id", "audience")).select(*schemas.API_RESPONSES.names) \
            .write.mode("overwrite").parquet(f"{_landed_path(checkpoint)}/batch={batch_id}")
        append(_waiting(spark, candidates_path, counts_path, checkpoint).where("answered").drop("answered"), counts_path)

    return run_batches(responses_stream, handle, checkpoint, available_now)


def store_unanswered(spark: SparkSession, candidates_path: str, counts_path: str, checkpoint: str) -> None:
    """Append a NULL count for every song id that still waits for its audience response.

    Run it while the query is stopped, once no more audience responses are expected: these
    tracks count as fetched from then on.
    """
    append(_waiting(spark, candidates_path, counts_path, checkpoint).drop("answered"), counts_path)
