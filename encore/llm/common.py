"""Helpers shared by the operators: words, letters, staged tables, document access."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import configure, work_path

#: Rows are handed to Python in batches of so many bytes, so that long texts don't fill a worker.
BATCH_BYTES = 8_000_000
#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text: maximal runs of anything but the six separators (NULL text: none)."""
    one_separator = F.translate(F.coalesce(text, F.lit("")), SEPARATORS[1:], " " * 5)
    return F.array_remove(F.split(one_separator, " "), "")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the session's shared folder and read it back.

    Cuts the lineage without tying the data to the executors that computed it.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship(spark: SparkSession) -> None:
    """Send this package to the executors, once for a Spark context, so that their Python workers can import it."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    if not any(name.startswith("encore-package") for name in context._python_includes) and package.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='encore-')}/encore-package", "zip", package.parent, package.name)
        context.addPyFile(archive)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of a data folder, after applying the session settings the operators rely on."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def release_memory() -> None:
    """Give memory that this Python worker has freed back to the system.

    Workers live on between stages, and what they hold unused is missing in later ones.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Working column names that clash with no column of ``df``, ignoring case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        candidate = f"_{name}"
        while candidate.lower() in taken:
            candidate = f"_{candidate}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out
