"""Writing jobs: reruns change nothing, failures write nothing, streams equal batches."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import history_load, stream_counts
from encore.plans.storage import read_back
from encore.sources.tables import read_table
from encore.streaming import aggregates as AG
from encore.streaming import ingest as SI
from encore.streaming.common import landed_files
from encore.streaming.popularity import start_stream_counts, store_unanswered
from tests.rows import frame, plays, raw, responses, track, ts


def copy(spark, sf_dir, name, dst):
    read_table(spark, sf_dir, name).write.parquet(dst)
    return dst


def test_second_history_load_inserts_nothing(spark, sf_dir, scratch):
    rawdf = read_table(spark, sf_dir, "history_raw")
    p = copy(spark, sf_dir, "plays", f"{scratch}/plays")
    s = copy(spark, sf_dir, "past_skips", f"{scratch}/skips")
    first = {r.target: r for r in history_load.load_history(spark, rawdf, p, s).collect()}
    second = {r.target: r for r in history_load.load_history(spark, rawdf, p, s).collect()}
    assert first["plays"].inserted > 0
    assert second["plays"].inserted == 0 and second["past_skips"].inserted == 0
    assert second["plays"].deduped == first["plays"].deduped
    stored = spark.read.parquet(p)
    assert stored.groupBy(*schemas.EVENT_KEY).count().where("count > 1").count() == 0


def test_history_load_fails_without_writing_on_bad_instant(spark, scratch):
    bad = raw(spark, [{"ts": "2024-01-01T10:00:00Z"}, {"ts": "garbage"}])
    with pytest.raises(Exception):
        history_load.load_history(spark, bad, f"{scratch}/p", f"{scratch}/s")
    assert not os.path.exists(f"{scratch}/p")


def _recent(spark, items, key="1", run=1):
    return responses(spark, [{"kind": "recent", "key": key, "run_id": run, "body": {"items": items}}])


def test_stream_counts_never_fetch_stored_tracks_again(spark, sf_dir, scratch):
    counts = copy(spark, sf_dir, "stream_counts", f"{scratch}/counts")
    t = {n: read_table(spark, sf_dir, n) for n in ("plays", "playlist_tracks", "api_responses")}
    now = F.lit("2027-01-01 00:00:00").cast("timestamp")
    first = stream_counts.collect_stream_counts(spark, t["plays"], t["playlist_tracks"], t["api_responses"],
                                                counts, f"{scratch}/st1", now=now)
    second = stream_counts.collect_stream_counts(spark, t["plays"], t["playlist_tracks"], t["api_responses"],
                                                 counts, f"{scratch}/st2", now=now)
    assert first.count() > 0 and second.count() == 0
    before = read_table(spark, sf_dir, "stream_counts").select("track_id").distinct()
    assert first.join(before, "track_id").count() == 0


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_streamed_history_grows_beside_stored_tables_that_are_only_read(spark, scratch):
    from tests.rows import skips

    at = ts("2024-01-01T10:00:00")
    plays(spark, [{"listener_id": 1, "played_at": at, "track_id": "old"}]).write.parquet(f"{scratch}/plays")
    skips(spark, [{"listener_id": 1, "played_at": at, "track_id": "old"}]).write.parquet(f"{scratch}/skips")
    records = [{"track_uri": f"music:track:{t}", "skipped": skipped, "ms_played": ms}
               for skipped in (False, True) for t, ms in (("old", 1), ("new", 2), ("new", 3))]
    for drop in range(2):  # the second drop repeats the first
        _land(raw(spark, records), f"{scratch}/land/drop-{drop}")
        SI.start_history_load(spark, landed_files(spark, f"{scratch}/land/drop-*", schemas.HISTORY_RAW, 1), f"{scratch}/plays-added",
                              f"{scratch}/skips-added", f"{scratch}/ck", plays_base=f"{scratch}/plays",
                              skips_base=f"{scratch}/skips").awaitTermination()
        for table in ("plays", "skips"):
            assert [r.track_id for r in spark.read.parquet(f"{scratch}/{table}").collect()] == ["old"]
            assert [(r.track_id, r.ms_played) for r in spark.read.parquet(f"{scratch}/{table}-added").collect()] == [("new", 2)]


def test_running_totals_survive_restart(spark, sf_dir, scratch):
    p = read_table(spark, sf_dir, "plays")
    ck, sink = f"{scratch}/ck", f"{scratch}/sink"
    parts = p.randomSplit([0.5, 0.5], seed=7)
    for i, part in enumerate(parts):
        _land(part, f"{scratch}/land/drop-{i}")
        AG.start_totals(landed_files(spark, f"{scratch}/land/drop-*", schemas.PLAYS, 1), sink, ck).awaitTermination()
    from encore.operators.analytics import total_hours, total_plays

    expected = total_plays(p).join(total_hours(p), "listener_id")
    got = AG.totals_now(spark, sink)
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    assert got.count() == expected.count()


def test_history_load_into_month_folders_equals_flat(spark, sf_dir, scratch):
    from encore.plans.storage import working_copy

    rawdf = read_table(spark, sf_dir, "history_raw")
    flat = (copy(spark, sf_dir, "plays", f"{scratch}/p"), copy(spark, sf_dir, "past_skips", f"{scratch}/s"))
    monthly = (working_copy(spark, sf_dir, "plays", monthly=True), working_copy(spark, sf_dir, "past_skips", monthly=True))
    a = history_load.load_history(spark, rawdf, *flat).collect()
    b = history_load.load_history(spark, rawdf, *monthly).collect()
    assert sorted(a) == sorted(b)
    months = [n for n in os.listdir(monthly[0].removeprefix("file:")) if n.startswith("played_month=")]
    assert len(months) > 12
    p_flat = read_back(spark, flat[0], schemas.PLAYS)
    p_month = read_back(spark, monthly[0], schemas.PLAYS)
    assert p_month.columns == p_flat.columns
    assert p_flat.exceptAll(p_month).count() == 0 and p_month.exceptAll(p_flat).count() == 0
    again = history_load.load_history(spark, rawdf, *monthly).collect()
    assert {r.target: r.inserted for r in again} == {"plays": 0, "past_skips": 0}


def test_replayed_stream_batches_add_nothing(spark, sf_dir, scratch):
    resp = read_table(spark, sf_dir, "api_responses").where(F.col("kind") == "recent")
    plays(spark, []).write.parquet(f"{scratch}/plays")
    SI.apply_recent_batch(spark, resp, f"{scratch}/plays")
    first = spark.read.parquet(f"{scratch}/plays").count()
    SI.apply_recent_batch(spark, resp, f"{scratch}/plays")
    assert first > 0 and spark.read.parquet(f"{scratch}/plays").count() == first

    rawdf = read_table(spark, sf_dir, "history_raw")
    read_table(spark, sf_dir, "past_skips").limit(0).write.parquet(f"{scratch}/skips")
    SI.apply_history_batch(spark, rawdf, f"{scratch}/plays", f"{scratch}/skips")
    counts = (spark.read.parquet(f"{scratch}/plays").count(), spark.read.parquet(f"{scratch}/skips").count())
    SI.apply_history_batch(spark, rawdf, f"{scratch}/plays", f"{scratch}/skips")
    assert (spark.read.parquet(f"{scratch}/plays").count(), spark.read.parquet(f"{scratch}/skips").count()) == counts


def test_top_artists_read_from_running_counts_equal_batch(spark, sf_dir, scratch):
    from encore.operators.analytics import top_artists

    p = read_table(spark, sf_dir, "plays")
    for i, part in enumerate(p.randomSplit([0.3, 0.7], seed=3)):
        _land(part, f"{scratch}/land/drop-{i}")
    AG.start_artist_counts(landed_files(spark, f"{scratch}/land/drop-*", schemas.PLAYS, 1), f"{scratch}/sink",
                           f"{scratch}/ck").awaitTermination()
    now = AG.top_artists_now(spark, f"{scratch}/sink")
    batch = top_artists(p)
    assert now.exceptAll(batch).count() == 0 and batch.exceptAll(now).count() == 0


@pytest.mark.parametrize("first, second", [("song_id", "audience"), ("audience", "song_id")])
def test_streamed_count_is_stored_when_its_responses_land_apart(spark, scratch, first, second):
    # Made-up responses of the second provider: t1 gets both, t2 never gets an audience.
    landed = responses(spark, [
        {"kind": "song_id", "key": "t1", "body": {"object": {"uuid": "u1", "name": "A"}}},
        {"kind": "song_id", "key": "t2", "body": {"object": {"uuid": "u2", "name": "B"}}},
        {"kind": "audience", "key": "u1", "body": {"items": [{"platform": "p", "plots": [{"date": "2026-01-01", "value": 7}]}]}}])
    spark.createDataFrame([("t1", "A", "X"), ("t2", "B", "Y")], "track_id string, track_name string, artist_names string") \
        .write.parquet(f"{scratch}/candidates")
    frame(spark, schemas.STREAM_COUNTS, []).write.parquet(f"{scratch}/counts")

    def stored():
        return sorted((r.track_id, r.stream_count) for r in spark.read.parquet(f"{scratch}/counts").collect())

    for k, kind in enumerate((first, second)):
        _land(landed.where(F.col("kind") == kind), f"{scratch}/land/drop-{k}")
        stream = landed_files(spark, f"{scratch}/land/drop-*", schemas.API_RESPONSES, 1)
        start_stream_counts(spark, stream, f"{scratch}/candidates", f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
        assert stored() == [("t1", 7)] * k
    for _ in range(2):
        store_unanswered(spark, f"{scratch}/candidates", f"{scratch}/counts", f"{scratch}/ck")
        assert stored() == [("t1", 7), ("t2", None)]
