"""Back-to-back runs of the same song (gaps and islands) without a one-task window.

A run continues while track_name and artist_name both equal the previous play's
(in (played_at, track_id) order); a NULL name always starts a run. A plain window
ordered over a whole listener's history puts that listener - or, for a single
timeline, the whole table - into one task. Instead:

1. Rows are bucketed by time (``bucket_seconds``). Within each (group, bucket) a
   window marks local run starts and numbers them (``local_id``). A bucket should fit
   one task: an hour suits one listener, a minute the timeline of all listeners.
2. Each bucket is summarised as its first song, last song and number of starts.
3. On that small table (one row per bucket), a window per group finds whether a
   bucket's first song continues the previous bucket's last (``cont``) and the runs
   completed before it (``offset``).
4. Joined back: ``run_no = offset + local_id - cont``, and the first row's
   ``is_new_run`` is ``1 - cont``.

Only step 3 is ordered per group, over bucket summaries whose count is bounded by
the time span, not by the number of plays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import top_k

BY = ("listener_id",)
SONG = ("track_name", "artist_name")


def same_song(prev: Column, cur: Column) -> Column:
    """A play continues a run when both names are set and equal to the previous play's."""
    return F.coalesce(
        (cur["track_name"] == prev["track_name"]) & (cur["artist_name"] == prev["artist_name"]), F.lit(False)
    )


def _time_bucket(bucket_seconds: int) -> Column:
    # Never NULL, so rows without a time keep a bucket and survive the join back.
    return F.coalesce(
        F.floor(F.unix_micros("played_at") / F.lit(bucket_seconds * 1_000_000)), F.lit(-(2**62))
    ).alias("_bucket")


def mark_runs(plays: DataFrame, by: Sequence[str] = BY, order: Sequence[str] = ("played_at", "track_id"),
              bucket_seconds: int = 3600, fields: Sequence[str] = SONG,
              continues: Callable[[Column, Column], Column] = same_song) -> DataFrame:
    """Every plays row with ``is_new_run`` (int) and ``run_no`` (bigint, from 1 per group).

    ``continues(prev, cur)`` decides whether a row continues the previous row's run;
    both arguments are structs of ``fields`` (a NULL ``prev`` never continues).
    """
    by, order, fields = list(by), list(order), list(fields)
    rows = plays.select("*", _time_bucket(bucket_seconds))
    part = [*by, "_bucket"]
    w_local = Window.partitionBy(*part).orderBy(*order)
    prev = F.struct(*[F.lag(f).over(w_local).alias(f) for f in fields])
    cur = F.struct(*[F.col(f) for f in fields])
    local_new = F.when(F.coalesce(continues(prev, cur), F.lit(False)), 0).otherwise(1)
    marked = rows.withColumn("_local_new", local_new).withColumn(
        "_local_id",
        F.sum("_local_new").over(w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    order_key = F.struct(*order)
    summary = marked.groupBy(*part).agg(
        F.min_by(F.struct(*fields), order_key).alias("_first"),
        F.max_by(F.struct(*fields), order_key).alias("_last"),
        F.sum("_local_new").alias("_starts"),
    )
    w_bucket = Window.partitionBy(*by).orderBy("_bucket")
    prev_last = F.lag("_last").over(w_bucket)
    cont = F.when(F.coalesce(continues(prev_last, F.col("_first")), F.lit(False)), 1).otherwise(0)
    offsets = summary.withColumn("_cont", cont).withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_starts") - F.col("_cont")).over(
                w_bucket.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*part, "_cont", "_offset")
    joined = marked.join(offsets, part)
    first_in_bucket = F.col("_local_id") == 1
    is_new = F.when(first_in_bucket & (F.col("_local_new") == 1), 1 - F.col("_cont")).otherwise(F.col("_local_new"))
    return joined.select(
        *[c for c in plays.columns],
        is_new.cast("int").alias("is_new_run"),
        (F.col("_offset") + F.col("_local_id") - F.col("_cont")).cast("bigint").alias("run_no"),
    )


def play_runs(plays: DataFrame, by: Sequence[str] = BY, bucket_seconds: int = 3600) -> DataFrame:
    """Run starts and run numbers per listener, one row per plays row."""
    return mark_runs(plays, by, bucket_seconds=bucket_seconds).select(
        *by, "played_at", "track_id", "is_new_run", "run_no"
    )


def run_lengths(plays: DataFrame, by: Sequence[str] = BY, bucket_seconds: int = 3600) -> DataFrame:
    """Length of every run per listener; streaks of a listener sum to its play count."""
    marked = mark_runs(plays, by, bucket_seconds=bucket_seconds)
    # A run has one song, so its names are part of the key and the aggregate needs no sort.
    return marked.groupBy(*by, "run_no", *SONG).agg(F.count(F.lit(1)).alias("streak"))


def longest_streaks(plays: DataFrame, k: int = 5, by: Sequence[str] = BY, bucket_seconds: int = 3600) -> DataFrame:
    """Per listener, the k songs with the longest run of consecutive plays."""
    runs = run_lengths(plays, by, bucket_seconds)
    best = runs.groupBy(*by, *SONG).agg(F.max("streak").alias("max_consecutive_plays"))
    return top_k(best, "max_consecutive_plays", list(SONG), k, by).select(
        *by, "rank", *SONG, "max_consecutive_plays"
    )


def single_timeline_streaks(plays: DataFrame, k: int = 5, bucket_seconds: int = 60) -> DataFrame:
    """Longest runs when the whole table is one timeline ordered by (played_at, track_id, listener_id)."""
    marked = mark_runs(plays, by=(), order=("played_at", "track_id", "listener_id"),
                       bucket_seconds=bucket_seconds)
    runs = marked.groupBy("run_no", *SONG).agg(F.count(F.lit(1)).alias("streak"))
    best = runs.groupBy(*SONG).agg(F.max("streak").alias("max_consecutive_plays"))
    return top_k(best, "max_consecutive_plays", list(SONG), k).select("rank", *SONG, "max_consecutive_plays")
