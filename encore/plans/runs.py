"""Runners: each job or query over a folder of tables, as ``(spark, data_dir) -> DataFrame``.

Read-only queries read the stored tables directly. Jobs that write first copy the
state they update into a fresh folder under the session's checkpoint dir, so the
input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import analytics as A
from encore.operators import playlists as PL
from encore.operators import popularity as P
from encore.operators import streaks as S
from encore.operators.approx import heavy_songs
from encore.operators.history import history_plays, history_skips
from encore.operators.keyed import check_table_constraints
from encore.plans import adhoc, backfill, history_load, ingest, playlist_sync, refresh, report, stream_counts
from encore.session import work_path
from encore.sources import history as HS
from encore.sources import responses as R
from encore.sources.tables import Tables

# A fixed instant stamped on rows a job writes, so reruns of a runner compare equal.
RUN_INSTANT = "2027-01-01 00:00:00"


def _now():
    return F.lit(RUN_INSTANT).cast("timestamp")


# ---- listening analytics -----------------------------------------------------

def run_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_artists(Tables(spark, data_dir).plays)


def run_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_tracks(Tables(spark, data_dir).plays)


def run_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.peak_hour(Tables(spark, data_dir).plays)


def run_total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.total_plays(Tables(spark, data_dir).plays)


def run_total_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.total_hours(Tables(spark, data_dir).plays)


def run_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unique_artists(Tables(spark, data_dir).plays)


def run_unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unique_tracks(Tables(spark, data_dir).plays)


def run_first_play(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.first_play(Tables(spark, data_dir).plays)


def run_most_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.most_skipped(Tables(spark, data_dir).past_skips)


def run_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_genre(Tables(spark, data_dir).plays)


def run_monthly_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_listening(Tables(spark, data_dir).plays)


def run_yearly_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.yearly_top_artist(Tables(spark, data_dir).plays)


def run_skip_share_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.skip_share_by_track(t.plays, t.past_skips)


def run_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.high_water_marks(Tables(spark, data_dir).plays)


def run_all_listeners_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.all_listeners_top_artists(Tables(spark, data_dir).plays)


def run_pending_artist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.pending_artist_tracks(Tables(spark, data_dir).plays)


def run_approx_unique_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_unique_artists(Tables(spark, data_dir).plays)


def run_approx_unique_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_unique_tracks(Tables(spark, data_dir).plays)


def run_approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_songs(Tables(spark, data_dir).plays)


def run_listening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.listening_report(Tables(spark, data_dir).plays)


def run_whole_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.whole_table_report(Tables(spark, data_dir).plays)


# ---- streaks -----------------------------------------------------------------

def run_play_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.play_runs(Tables(spark, data_dir).plays)


def run_run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.run_lengths(Tables(spark, data_dir).plays)


def run_longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.longest_streaks(Tables(spark, data_dir).plays)


def run_single_timeline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.single_timeline_streaks(Tables(spark, data_dir).plays)


# ---- history -----------------------------------------------------------------

def run_parse_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Tables(spark, data_dir).history_raw
    return HS.parse_history_export(raw, quarantine_path=work_path(spark, "history-quarantine"))


def run_history_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_plays(Tables(spark, data_dir).history_raw)


def run_history_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_skips(Tables(spark, data_dir).history_raw)


def run_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history_load.load_stats(t.history_raw, t.plays, t.past_skips)


def run_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history_load.load_history(spark, t.history_raw, work_path(spark, "plays-added"), work_path(spark, "skips-added"),
                                     plays_base=t.path("plays"), skips_base=t.path("past_skips"))


def run_check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return check_table_constraints(t.plays, t.past_skips)


# ---- landed responses ----------------------------------------------------------

def run_latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_responses(Tables(spark, data_dir).api_responses)


def run_resolve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.resolve_lookups(Tables(spark, data_dir).api_responses)


def run_track_artist_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.track_artist_catalog(Tables(spark, data_dir).api_responses)


def run_artist_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.artist_genre_lookup(Tables(spark, data_dir).api_responses)


def run_song_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.song_id_lookup(Tables(spark, data_dir).api_responses)


def run_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.audience_counts(Tables(spark, data_dir).api_responses).drop("received_at")


def run_recent_play_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_play_items(Tables(spark, data_dir).api_responses)


def run_playlist_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.playlist_headers(Tables(spark, data_dir).api_responses).drop("received_at")


def run_playlist_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.playlist_page_items(Tables(spark, data_dir).api_responses).select(*R.PAGE_ITEM_COLUMNS)


# ---- incremental ingest and backfill -------------------------------------------

def run_new_recent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.new_recent_keys(t.api_responses, t.plays)


def run_new_primary_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.new_primary_artists(t.api_responses, t.plays)


def run_ingest_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ingest.ingest_recent(spark, t.api_responses, work_path(spark, "plays-added"), work_path(spark, "recent-staging"),
                                work_path(spark, "recent-quarantine"), plays_base=t.path("plays"))


def run_backfill_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return backfill.backfill(spark, t.path("plays"), t.api_responses, work_path(spark, "plays-next"))


def run_backfill_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return backfill.fill_genres(spark, t.path("plays"), t.api_responses, work_path(spark, "plays-next"))


# ---- playlists -------------------------------------------------------------------

def run_changed_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    changed = PL.changed_playlists(R.playlist_headers(t.api_responses), t.playlist_snapshots)
    return changed.select("playlist_id", "listener_id", "stored_snapshot", "current_snapshot", "is_new")


def run_playlist_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.playlist_sizes(Tables(spark, data_dir).playlist_tracks)


def run_largest_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.largest_playlist(Tables(spark, data_dir).playlist_tracks)


def _sync(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return playlist_sync.sync_playlists(
        spark, t.api_responses, t.path("playlist_snapshots"), t.path("playlist_tracks"),
        work_path(spark, "snapshots-next"), work_path(spark, "playlist-tracks-next"), now=_now(),
    )


def run_sync_playlist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sync(spark, data_dir)[0]


def run_sync_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sync(spark, data_dir)[1]


def run_playlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return playlist_sync.playlist_changes(R.playlist_headers(t.api_responses), R.playlist_page_items(t.api_responses),
                                          t.playlist_snapshots, t.playlist_tracks)


# ---- popularity --------------------------------------------------------------------

def run_stream_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.stream_candidates(t.plays, t.playlist_tracks)


def run_unfetched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.unfetched_tracks(P.stream_candidates(t.plays, t.playlist_tracks), t.stream_counts)


def run_stream_count_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    unfetched = P.unfetched_tracks(P.stream_candidates(t.plays, t.playlist_tracks), t.stream_counts)
    return stream_counts.lookups_for(unfetched, t.api_responses)


def run_collect_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stream_counts.collect_stream_counts(
        spark, t.plays, t.playlist_tracks, t.api_responses, work_path(spark, "stream-counts-added"),
        work_path(spark, "stream-counts-staging"), now=_now(), counts_base=t.path("stream_counts"),
    )


def run_top_global_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.top_global_streams(t.plays, t.stream_counts)


# ---- all stored tables ----------------------------------------------------------------

def run_refresh_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refresh.refresh(spark, work_path(spark, "stored-versions"), data_dir, t.history_raw, t.api_responses, now=_now())


# ---- ad-hoc --------------------------------------------------------------------------

# A sample caller question: listening hours by platform, busiest first.
SAMPLE_QUESTION_SQL = """
SELECT platform, count(*) AS plays, round(sum(duration_s) / 3600, 2) AS hours
FROM plays GROUP BY platform ORDER BY plays DESC, platform
"""


def run_adhoc_query(spark: SparkSession, data_dir: str, sql: str = SAMPLE_QUESTION_SQL) -> DataFrame:
    return adhoc.adhoc_query(adhoc.open_tables(spark, data_dir), sql)



# ---- sessions and platforms --------------------------------------------------------

def run_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.sessions import listening_sessions

    return listening_sessions(Tables(spark, data_dir).plays)


def run_listening_sessions_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.sessions import listening_sessions_by_platform

    return listening_sessions_by_platform(Tables(spark, data_dir).plays)


def run_platform_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.sessions import platform_listening

    return platform_listening(Tables(spark, data_dir).plays)


def run_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.sessions import daily_activity

    return daily_activity(Tables(spark, data_dir).plays)


def run_artist_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    from encore.operators.sessions import artist_loyalty

    return artist_loyalty(Tables(spark, data_dir).plays)
