"""Stored tables: declared-schema scans of a folder holding ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from encore import schemas
from encore.session import configure


def table_path(root: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a stored table with a declared schema.

    A table that does not exist yet counts as empty (first run of a job); any other
    read error is raised, so a corrupt state table never silently becomes "no state".
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the project's stored tables from a data folder, with its declared columns only
    (a folder partition column, if the table has one, is left out)."""
    schema = schemas.TABLES[name]
    return scan_table(spark, table_path(root, name), schema).select(*schema.fieldNames())


class Tables:
    """The project's tables inside one data folder, read lazily by name.

    Opening a folder applies the library's session settings (UTC instants, adaptive
    execution), since hours, days and months are computed in the session time zone.
    """

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
