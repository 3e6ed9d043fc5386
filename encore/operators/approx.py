"""Heavy songs: songs holding at least a given share of all plays.

The song domain is bounded by the catalog, so exact counts with a map-side partial
aggregate are cheap at any scale: each task ships at most one row per song it saw.
Estimates are therefore exact, which is within any error bound; the total row
count enters as a scalar subquery, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_songs(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """(track_name, artist_name, plays_estimate) of songs with at least ``share`` of all rows."""
    counts = plays.groupBy("track_name", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    total = plays.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "track_name", "artist_name", F.col("n").cast("double").alias("plays_estimate")
    )


APPROX_HEAVY_SONGS_SQL = """
SELECT track_name, artist_name, count(*)::DOUBLE AS plays_estimate FROM plays
GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM plays)
"""
