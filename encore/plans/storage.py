"""Writing tables: fresh locations, append-only targets, staged results."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import columns as C
from encore.session import work_path
from encore.sources.tables import read_table, scan_table


def stored_table(spark: SparkSession, path: str, schema, base: str | None = None) -> DataFrame:
    """The rows of a stored table that grows at ``path``.

    With ``base``, the table also has the rows of that location, which jobs only read:
    they add to ``path`` alone, so a large table need not be copied before it grows.
    """
    own = scan_table(spark, path, schema)
    if base is None:
        return own
    names = schema.fieldNames()
    return scan_table(spark, base, schema).select(*names).unionByName(own.select(*names))


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh location for an intermediate result, removed when the block ends."""
    path = work_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_new(df: DataFrame, path: str) -> str:
    """Write a table to a new location (never over a path the plan may read)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def append(df: DataFrame, path: str) -> None:
    """Append rows to a stored table."""
    df.write.mode("append").parquet(path)


def is_month_partitioned(stored: DataFrame) -> bool:
    """True when a scanned event table carries the month folder partition."""
    return schemas.EVENT_PARTITION in stored.columns


def by_month(df: DataFrame) -> DataFrame:
    """Event rows with their month column, rebalanced on it before a partitioned write.

    The rebalance hint lets adaptive execution merge small month partitions and
    split large ones, so each month folder gets a few right-sized files instead of
    one file per task (tiny files at small scale, oversized tasks at large scale).
    """
    return df.withColumn(schemas.EVENT_PARTITION, C.month_key("played_at")).hint("rebalance", schemas.EVENT_PARTITION)


def months_in(spark: SparkSession, path: str) -> list[str | None]:
    """The months that an event table has folders for, from the folder names alone (no table: none)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    prefix = f"{schemas.EVENT_PARTITION}="
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    months = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
    return [None if month == "__HIVE_DEFAULT_PARTITION__" else month for month in months]


def in_months(months: Sequence[str | None]) -> Column:
    """True for event rows of the given month folders; a filter on folders, so no other folder is read."""
    known = F.coalesce(F.col(schemas.EVENT_PARTITION).isin([m for m in months if m is not None]), F.lit(False))
    return known | F.col(schemas.EVENT_PARTITION).isNull() if None in months else known


def read_layers(spark: SparkSession, paths: Sequence[str], schema) -> DataFrame:
    """An event table kept as layers, oldest first: a month's rows are those of the last layer that has the month.

    A job can so replace single months at a new location, and the files of all others stay
    as they are. Layers after the first must have month folders; one that was never written has none.
    """
    layers, replaced = [], []
    for path in reversed(paths[1:]):
        months = months_in(spark, path)
        if months:
            layers.append(scan_table(spark, path, schema).where(~in_months(replaced)))
            replaced += months
    table = scan_table(spark, paths[0], schema)
    if layers:
        table = table.where(~in_months(replaced))
    for layer in layers:
        table = table.unionByName(layer)
    return table


def append_events(df: DataFrame, path: str, partitioned: bool) -> None:
    """Append event rows following the stored table's layout (month folders or flat files)."""
    if partitioned:
        by_month(df).write.mode("append").partitionBy(schemas.EVENT_PARTITION).parquet(path)
    else:
        append(df, path)


def working_copy(spark: SparkSession, data_dir: str, name: str, monthly: bool = False) -> str:
    """Copy a stored table into a fresh folder a job may append to; returns its path.

    With ``monthly`` an event table is laid out in month folders, the layout that
    lets stored-key comparisons skip whole months.
    """
    path = work_path(spark, name)
    df = read_table(spark, data_dir, name)
    if monthly:
        by_month(df).write.partitionBy(schemas.EVENT_PARTITION).parquet(path)
    else:
        df.write.parquet(path)
    return path


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this run wrote, with its declared columns only."""
    return scan_table(spark, path, schema).select(*schema.fieldNames())
