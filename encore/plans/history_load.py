"""Load exported history into plays and past_skips, adding only keys not stored yet.

One scan of the export feeds both targets: records are routed by the skip flag,
deduplicated per (target, listener, instant, track) with one shuffle on the event
key (the lowest source position wins), compared with the stored keys, and staged
to a written table. Staging cuts the lineage, so the appends and the counts read
one consistent result even if executors are lost mid-job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import columns as C
from encore.operators import history as H
from encore.operators.keyed import Bounds, require_not_null, stored_within
from encore.plans.storage import append_events, is_month_partitioned, staging, stored_table, write_new
from encore.sources.tables import scan_table

STATS_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("found", T.LongType()),
    T.StructField("deduped", T.LongType()), T.StructField("inserted", T.LongType()),
])


def _stored_keys(plays: DataFrame, skips: DataFrame, within: Bounds | None = None) -> DataFrame:
    keys = (
        stored_within(plays, within).select(F.lit(H.PLAYS_TARGET).alias("target"), *schemas.EVENT_KEY)
        .unionByName(stored_within(skips, within).select(F.lit(H.SKIPS_TARGET).alias("target"), *schemas.EVENT_KEY))
    )
    return keys.withColumn("_stored", F.lit(True))


def stage_history(raw: DataFrame, plays: DataFrame, skips: DataFrame, strict: bool = True,
                  within: Bounds | None = None, count_as: str | None = None) -> DataFrame:
    """Deduplicated track records of both targets with ``_new`` = key not stored in its target."""
    deduped = H.deduped_history(raw, strict=strict, count_as=count_as)
    stored = _stored_keys(plays, skips, within)
    joined = deduped.join(stored, ["target", *schemas.EVENT_KEY], "left")
    return joined.withColumn("_new", F.col("_stored").isNull()).drop("_stored")


def export_census(raw: DataFrame) -> tuple[dict[str, int], Bounds | None]:
    """Track records found per target and the export's time range, from one small aggregate."""
    census = H.track_events(raw, strict=True).groupBy("target").agg(
        F.count(F.lit(1)).alias("found"),
        F.unix_micros(F.min("played_at")).alias("lo"), F.unix_micros(F.max("played_at")).alias("hi"),
        C.month_key(F.min("played_at")).alias("lo_m"), C.month_key(F.max("played_at")).alias("hi_m"),
    ).collect()
    found = {r["target"]: int(r["found"]) for r in census}
    ranged = [r for r in census if r["lo"] is not None]
    if not ranged:
        return found, None
    return found, Bounds(min(r["lo"] for r in ranged), max(r["hi"] for r in ranged),
                         min(r["lo_m"] for r in ranged), max(r["hi_m"] for r in ranged))


def load_history(spark: SparkSession, raw: DataFrame, plays_path: str, skips_path: str,
                 plays_base: str | None = None, skips_base: str | None = None) -> DataFrame:
    """Append new history rows to the stored tables; returns counts per target.

    A census of the export gives the found counts and its time range; the stored
    keys are read only inside that range (literal bounds reach the Parquet scan,
    and month folders outside it are skipped). Staging keeps every deduplicated key
    with its ``_new`` flag but carries the payload only for new rows, so the counts
    are read back exactly from a written table (they stay right when tasks are
    retried) without rewriting old rows. New rows are appended in the stored
    table's layout, and the staged rows are removed. Keys under the bases, which are
    only read, count as stored too. Fails before appending anything on a ts that does not parse or
    a NULL key; rerunning with the same export inserts nothing.
    """
    plays = stored_table(spark, plays_path, schemas.PLAYS, plays_base)
    skips = stored_table(spark, skips_path, schemas.PAST_SKIPS, skips_base)
    monthly = [is_month_partitioned(scan_table(spark, path, schema))
               for path, schema in ((plays_path, schemas.PLAYS), (skips_path, schemas.PAST_SKIPS))]
    found, within = export_census(raw)

    staged = stage_history(raw, plays, skips, strict=True, within=within)
    keep = set(["target", "_new", *schemas.EVENT_KEY])
    slim = staged.select(*[
        F.col(c) if c in keep else F.when(F.col("_new"), F.col(c)).alias(c) for c in staged.columns
    ])
    with staging(spark, "history-staging") as staging_path:
        write_new(slim, staging_path)
        stage = spark.read.schema(slim.schema).parquet(staging_path)
        counts = {r["target"]: r for r in stage.groupBy("target").agg(
            F.count(F.lit(1)).alias("deduped"), F.count_if(F.col("_new")).alias("inserted")).collect()}
        new = stage.where(F.col("_new"))
        require_not_null(new, schemas.EVENT_KEY, "history load")
        append_events(H.history_to_plays(new.where(F.col("target") == H.PLAYS_TARGET)), plays_path, monthly[0])
        append_events(H.history_to_skips(new.where(F.col("target") == H.SKIPS_TARGET)), skips_path, monthly[1])
    rows = []
    for target in (H.PLAYS_TARGET, H.SKIPS_TARGET):
        c = counts.get(target)
        rows.append((target, found.get(target, 0), int(c["deduped"]) if c else 0, int(c["inserted"]) if c else 0))
    return spark.createDataFrame(rows, STATS_SCHEMA)


def load_stats(raw: DataFrame, plays: DataFrame, skips: DataFrame) -> DataFrame:
    """Per listener and target: rows found, distinct keys, and keys not stored yet (long form).

    One scan of the export: the dedup aggregate also counts the records behind each
    key, so the found counts are sums of those.
    """
    staged = stage_history(raw, plays, skips, count_as="_records")
    per = staged.groupBy("listener_id", "target").agg(
        F.sum("_records").alias("found"), F.count(F.lit(1)).alias("deduped"),
        F.count_if(F.col("_new")).alias("inserted"),
    )
    long = per.selectExpr(
        "listener_id", "target",
        "stack(3, 'found', found, 'deduped', deduped, 'inserted', inserted) as (stage, rows)",
    ).where(F.col("rows") > 0)
    return long.select("listener_id", "target", "stage", F.col("rows").cast("bigint").alias("rows"))


LOAD_STATS_SQL = """
WITH e AS (
  SELECT listener_id, ts::TIMESTAMPTZ AS played_at, regexp_extract(track_uri, '[^:]*$') AS track_id,
         CASE WHEN skipped THEN 'past_skips' ELSE 'plays' END AS target
  FROM history_raw WHERE starts_with(track_uri, 'music:track:')),
d AS (SELECT DISTINCT listener_id, played_at, track_id, target FROM e),
n AS (
  SELECT * FROM d WHERE target = 'plays' AND NOT EXISTS (
    SELECT 1 FROM plays p WHERE p.listener_id = d.listener_id AND p.played_at = d.played_at AND p.track_id = d.track_id)
  UNION ALL
  SELECT * FROM d WHERE target = 'past_skips' AND NOT EXISTS (
    SELECT 1 FROM past_skips p WHERE p.listener_id = d.listener_id AND p.played_at = d.played_at AND p.track_id = d.track_id))
SELECT listener_id, target, 'found' AS stage, count(*) AS rows FROM e GROUP BY 1, 2
UNION ALL SELECT listener_id, target, 'deduped', count(*) FROM d GROUP BY 1, 2
UNION ALL SELECT listener_id, target, 'inserted', count(*) FROM n GROUP BY 1, 2
"""

LOAD_HISTORY_SQL = """
WITH s AS (""" + LOAD_STATS_SQL + """)
SELECT t.target,
       coalesce(sum(rows) FILTER (WHERE stage = 'found'), 0)::BIGINT AS found,
       coalesce(sum(rows) FILTER (WHERE stage = 'deduped'), 0)::BIGINT AS deduped,
       coalesce(sum(rows) FILTER (WHERE stage = 'inserted'), 0)::BIGINT AS inserted
FROM (VALUES ('plays'), ('past_skips')) t(target) LEFT JOIN s ON s.target = t.target
GROUP BY t.target
"""
