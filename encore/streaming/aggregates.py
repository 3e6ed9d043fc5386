"""Running per-listener totals and per-artist play counts over a stream of plays rows.

The aggregation state lives in the checkpoint's state store, so a restarted query
continues from its last committed batch; no watermark is set, because late rows
with old instants must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.streaming.common import changelog_sink, current_state


def running_totals(plays_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: plays and exact decimal seconds per listener."""
    return plays_stream.groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum(C.exact_seconds("duration_s")).alias("seconds")
    )


def running_artist_counts(plays_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: plays per listener and artist name (NULL is a group)."""
    return plays_stream.groupBy("listener_id", "artist_name").agg(F.count(F.lit(1)).alias("plays"))


def start_totals(plays_stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    return changelog_sink(running_totals(plays_stream), sink_path, checkpoint, available_now)


def start_artist_counts(plays_stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True):
    return changelog_sink(running_artist_counts(plays_stream), sink_path, checkpoint, available_now)


def totals_now(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current totals: plays and hours rounded half up to two decimals."""
    state = current_state(spark, sink_path, ["listener_id"])
    return state.select("listener_id", F.col("plays").cast("bigint").alias("plays"),
                        C.round_hours(F.col("seconds")).alias("hours"))


def artist_counts_now(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current plays per listener and artist."""
    return current_state(spark, sink_path, ["listener_id", "artist_name"]).select(
        "listener_id", "artist_name", F.col("plays").cast("bigint").alias("plays")
    )


def top_artists_now(spark: SparkSession, sink_path: str, k: int = 5) -> DataFrame:
    """Each listener's current top artists, read from the running counts at any time."""
    from encore.operators.ranking import top_k

    counts = artist_counts_now(spark, sink_path)
    return top_k(counts, "plays", ["artist_name"], k, ["listener_id"]).select("listener_id", "rank", "artist_name", "plays")
