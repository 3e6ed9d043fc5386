"""Plan shape: no Python in query plans, pruned scans, and results independent of partitioning."""

import re

import pytest

from encore.plans import runs
from tests.helpers import rows_of

READ_ONLY = [
    "top_artists", "top_tracks", "peak_hour", "total_plays", "total_hours", "unique_artists", "unique_tracks",
    "first_play", "largest_playlist", "most_skipped", "top_global_streams", "top_genre", "play_runs",
    "run_lengths", "longest_streaks", "all_listeners_top_artists", "single_timeline_streaks", "monthly_listening",
    "yearly_top_artist", "skip_share_by_track", "high_water_marks", "new_recent_keys", "new_primary_artists",
    "pending_artist_tracks", "changed_playlists", "playlist_sizes", "stream_candidates", "unfetched_tracks",
    "stream_count_lookups", "load_stats", "listening_report", "check_table_constraints", "resolve_lookups",
    "track_artist_catalog", "artist_genre_lookup", "song_id_lookup", "audience_counts", "latest_responses",
    "whole_table_report", "approx_unique_artists", "approx_unique_tracks", "approx_heavy_songs",
    "history_plays", "history_skips", "recent_play_items", "playlist_headers", "playlist_page_items",
    "listening_sessions", "platform_listening", "daily_activity", "artist_loyalty", "parse_history_export",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_query_plans(spark, sf_dir, name):
    text = plan_text(getattr(runs, f"run_{name}")(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(runs.run_top_artists(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<listener_id:bigint,artist_name:string>"]


def test_per_listener_streak_windows_are_partitioned(spark, sf_dir):
    plan = runs.run_play_runs(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("listener_id" in spec for spec in windows)


@pytest.mark.parametrize("name", ["top_artists", "play_runs", "longest_streaks", "single_timeline_streaks",
                                  "listening_report", "resolve_lookups", "playlist_page_items", "history_plays"])
def test_partition_count_changes_no_result(spark, sf_dir, name):
    runner = getattr(runs, f"run_{name}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(runner(spark, sf_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(runner(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
