"""Versioned table state for streaming jobs: each micro-batch writes a new version folder.

A version is committed by a marker file written after its tables, so a batch that
failed half-way leaves an uncommitted folder that is simply ignored; replaying the
batch rebuilds it from the last committed version. Uses the Hadoop file system of
the session, so it works on any shared store the cluster can write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_VERSION_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """(batch_id, folder) of every committed version, oldest first."""
    fs, root, jvm = _fs(spark, state_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("batch-"):
            continue
        folder = status.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folder + "/" + MARKER)):
            out.append((int(name.split("-")[1]), folder))
    return sorted(out)


def latest(spark: SparkSession, state_dir: str) -> str | None:
    versions = committed_versions(spark, state_dir)
    return versions[-1][1] if versions else None


def new_version(state_dir: str, batch_id: int, full: bool = True) -> str:
    """A fresh folder for this attempt of a batch, which holds whole tables or only what the batch adds."""
    return f"{state_dir}/batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}{'' if full else '-added'}"


def is_full(folder: str) -> bool:
    return not folder.endswith("-added")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a version; only for folders that the caller made itself."""
    fs, path, _ = _fs(spark, folder)
    fs.delete(path, True)


def commit(spark: SparkSession, folder: str) -> None:
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder + "/" + MARKER), True).close()
