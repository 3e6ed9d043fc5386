"""Bring a stored plays table of an older layout to the current 15 columns, keeping every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.operators.keyed import conform_schema
from encore.plans.storage import read_back, write_new
from encore.sources.tables import scan_table


def migrate_plays(spark: SparkSession, src_path: str, dst_path: str) -> DataFrame:
    """Write the migrated plays table to a new location and return it.

    A missing artist_genres becomes NULL, stale columns are dropped, other values
    are unchanged. The table is read with the current columns, not those of one of its
    files, so files of both layouts may lie side by side.
    """
    write_new(conform_schema(scan_table(spark, src_path, schemas.PLAYS), schemas.PLAYS), dst_path)
    return read_back(spark, dst_path, schemas.PLAYS)
