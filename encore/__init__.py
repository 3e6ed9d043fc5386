"""encore: listening-history analytics on Spark.

Loads exported listening history and landed web-API responses into deduplicated
tables of plays and skips, keeps playlists in sync, enriches tracks with artists,
genres and global popularity, and answers listening questions (top artists and
tracks, hours, peak hour, repeat streaks) in batch or incrementally.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session", "schemas"]
