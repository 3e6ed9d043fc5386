"""Merging listens that were stored twice, once from a poll and once from an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import schemas
from encore.operators.keyed import merge_double_listens
from encore.plans.storage import read_back, write_new


def merge_double_recorded(spark: SparkSession, plays: DataFrame, next_path: str) -> DataFrame:
    """Write the next plays table, in which each listen counts once, to a new location."""
    write_new(merge_double_listens(plays.select(*schemas.PLAYS.fieldNames())), next_path)
    return read_back(spark, next_path, schemas.PLAYS)
