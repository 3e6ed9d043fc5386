"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def landed_files(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files landing under ``path`` (a folder or glob), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch query; with ``available_now`` it processes what has landed and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def changelog_sink(stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish a streaming aggregate in update mode; each micro-batch's changed groups land in
    ``sink_path/batch=<id>`` (overwritten on replay, so a replayed batch is harmless)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_path, f"batch={batch_id}"))

    writer = (
        stream.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_state(spark: SparkSession, sink_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest published value of every group in a changelog table."""
    log = spark.read.parquet(sink_path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch")
