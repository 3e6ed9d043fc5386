"""One refresh of all stored tables: what it reports, running it again, and a run that is stopped."""

import pytest
from pyspark.sql import functions as F

from encore.plans import refresh
from encore.plans import runs
from encore.sources.tables import Tables


def test_refresh_equals_its_jobs_and_repeats_nothing(spark, data_root, scratch):
    start = f"{data_root}/sf0.001"
    t = Tables(spark, start)
    state, now = f"{scratch}/state", F.lit("2027-01-01").cast("timestamp")
    first = {r.table_name: r for r in refresh.refresh(spark, state, start, t.history_raw, t.api_responses, now).collect()}
    assert list(first) == list(refresh.STORED)
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in first.values())
    loaded = {r.target: r.inserted for r in runs.run_load_history(spark, start).collect()}
    assert first["past_skips"].rows_added == loaded["past_skips"] and first["plays"].rows_added >= loaded["plays"] > 0

    new = Tables(spark, refresh.current_folder(spark, state, start))
    for name, job in (("playlist_tracks", runs.run_sync_playlist_tracks), ("playlist_snapshots", runs.run_sync_playlist_snapshots)):
        alone, together = job(spark, start), getattr(new, name)
        assert alone.exceptAll(together).count() == together.exceptAll(alone).count() == 0
    keys = ["listener_id", "played_at", "track_id"]
    changed = t.plays.exceptAll(new.plays)  # rows that stayed but were filled in
    assert changed.count() == first["plays"].rows_changed and changed.join(new.plays, keys, "left_anti").count() == 0

    again = refresh.refresh(spark, state, start, t.history_raw, t.api_responses, now).collect()
    assert [(r.rows_added, r.rows_removed, r.rows_changed) for r in again] == [(0, 0, 0)] * 5


def test_a_stopped_refresh_leaves_the_old_tables(spark, data_root, scratch, monkeypatch):
    start, state = f"{data_root}/sf0.001", f"{scratch}/state"
    t = Tables(spark, start)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "collect_stream_counts", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh(spark, state, start, t.history_raw, t.api_responses)
    assert refresh.current_folder(spark, state, start) == start
