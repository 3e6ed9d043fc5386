"""Answer a plain-language listening question: a caller-supplied writer turns it into SQL.

The writer (for example a hosted language model client) receives a description of
the five stored tables, built from their declared schemas plus notes on how the
columns are filled, and the question; it returns one SELECT or WITH query, which
runs through the ad-hoc path (subquery under an outer LIMIT).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.plans.adhoc import STORED_TABLES, adhoc_query, open_tables

# How the stored columns are filled, for whoever writes the query.
COLUMN_NOTES = (
    "All instants are UTC. plays holds listens not flagged as skipped; past_skips holds skipped ones.",
    "plays.duration_s is time listened for rows loaded from exported history and track length for rows from recent polls.",
    "Count artists by plays.artist_name and songs by (track_name, artist_name), not by ids.",
    "artist_ids, artist_names and artist_genres are comma-joined text; names may themselves contain commas.",
    "stream_counts may hold one track_id more than once; use the highest non-NULL stream_count per track.",
    "Write Spark SQL: one SELECT or WITH query, no statements that change data.",
)


def describe_tables(names=STORED_TABLES) -> str:
    """A plain-text description of the stored tables and their columns."""
    lines = []
    for name in names:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name].fields)
        lines.append(f"{name}({cols})")
    return "\n".join(lines + list(COLUMN_NOTES))


def ask_listening_question(spark: SparkSession, data_dir: str, listener_id: int, question: str,
                           write_sql: Callable[[str, str], str], max_rows: int = 500) -> DataFrame:
    """Have ``write_sql(description, question)`` write the query, then run it over the listener's own listens.

    Playlists and stream counts carry no listener and are shared.
    """
    if not question or not question.strip():
        raise ValueError("empty question")
    own = open_tables(spark, data_dir, listener_id=listener_id)
    return adhoc_query(own, write_sql(describe_tables(), question.strip()), max_rows=max_rows)
