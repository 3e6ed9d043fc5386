"""Edge cases of the listening semantics, on small made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.operators import analytics as A
from encore.operators import popularity as P
from encore.operators import streaks as S
from encore.plans import report
from encore.sources import responses as R
from tests.rows import plays, raw, responses, track, ts


def test_parse_history_quarantines_bad_instants(spark, scratch):
    from encore.sources.history import parse_history_export

    df = raw(spark, [{"ts": "bad"}, {"ts": "2024-01-01T10:00:01Z"}, {"track_uri": None, "episode_uri": "e"}])
    out = parse_history_export(df, quarantine_path=f"{scratch}/q")
    assert sorted(r.kind for r in out.collect()) == ["episode", "track"]
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_python_style_rounding_of_track_length(spark):
    df = spark.createDataFrame([(200050,), (200150,), (200250,), (200350,), (None,)], "ms long")
    got = [r[0] for r in df.select(C.track_seconds("ms")).collect()]
    assert got == [200.1, 200.2, 200.2, 200.3, 0.0]


def test_total_hours_mix_listened_and_track_length(spark):
    df = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": "a", "duration_s": 90.0},
                       {"listener_id": 1, "played_at": ts("2024-01-02T00:00:00"), "track_id": "b", "duration_s": 270.0}])
    assert A.total_hours(df).first().hours == Decimal("0.10")


def test_total_hours_rounds_half_up_exactly(spark):
    # 18 seconds is exactly 0.005 hours.
    df = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": "a", "duration_s": 18.0},
                       {"listener_id": 2, "played_at": ts("2024-01-01T00:00:00"), "track_id": "a", "duration_s": None}])
    got = {r.listener_id: r.hours for r in A.total_hours(df).collect()}
    assert got == {1: Decimal("0.01"), 2: None}


def test_rankings_break_ties_by_name_nulls_last(spark):
    names = ["B", "B", "A", "A", None, None]
    df = plays(spark, [{"listener_id": 1, "played_at": ts(f"2024-01-01T00:00:0{i}"), "track_id": "t", "artist_name": n}
                       for i, n in enumerate(names)])
    assert [r.artist_name for r in A.top_artists(df).orderBy("rank").collect()] == ["A", "B", None]


def test_empty_plays_report(spark):
    empty = plays(spark, [])
    rows = {r.section: r.value for r in report.whole_table_report(empty).collect()}
    assert rows == {"total_plays": Decimal("0.00"), "total_hours": None}
    assert A.peak_hour(empty).count() == 0


def test_peak_hour_in_time_zone(spark):
    df = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-15T03:00:00"), "track_id": "t"}])
    assert A.peak_hour(df).first().hour == 3
    assert A.peak_hour(df, tz="America/Toronto").first().hour == 22


def test_artist_names_with_commas_stay_whole(spark):
    body = track("t1", artists=(("x", "X, Y"), ("z", "Z")))
    df = responses(spark, [{"kind": "track", "key": "t1", "body": body}])
    row = R.track_artist_catalog(df).first()
    assert (row.artist_names, row.artist_name, row.artist_ids) == ("X, Y,Z", "X, Y", "x,z")


def test_retry_rule(spark):
    rows = []
    for key, attempts in {"a": [200], "b": [429, 200], "c": [429, 429], "d": [403, 200]}.items():
        for i, status in enumerate(attempts, start=1):
            rows.append({"kind": "artist", "key": key, "attempt": i, "status": status,
                         "body": {"id": key, "genres": ["g"]} if status == 200 else {"error": status}})
    rows.append({"kind": "artist", "key": "e", "status": 200, "body": '{"id": "e", "genres": ['})
    got = {r.key: r.resolved for r in R.resolve_lookups(responses(spark, rows)).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": False}


def test_latest_run_supersedes_earlier(spark):
    df = responses(spark, [{"kind": "artist", "key": "a", "run_id": 1, "body": {"id": "a", "genres": ["old"]}},
                           {"kind": "artist", "key": "a", "run_id": 2, "status": 500, "body": "<html>"}])
    assert R.artist_genre_lookup(df).count() == 0
    assert R.latest_responses(df).first().run_id == 2


def test_genres_empty_versus_unresolved(spark):
    df = responses(spark, [{"kind": "artist", "key": "a", "body": {"id": "a", "genres": []}}])
    assert R.artist_genre_lookup(df).first().genres == ""


def test_top_genre_counts_each_row_once_per_genre(spark):
    df = plays(spark, [
        {"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": "a", "artist_genres": "rock,,pop"},
        {"listener_id": 1, "played_at": ts("2024-01-01T00:00:01"), "track_id": "b", "artist_genres": "pop"},
        {"listener_id": 1, "played_at": ts("2024-01-01T00:00:02"), "track_id": "c", "artist_genres": ""},
        {"listener_id": 1, "played_at": ts("2024-01-01T00:00:03"), "track_id": "d", "artist_genres": None},
    ])
    row = A.top_genre(df).first()
    assert (row.genre, row.plays) == ("pop", 2)


def test_stream_candidates_exclude_exactly_sized_playlists(spark):
    from encore import schemas
    from tests.rows import frame

    pt = []
    for pid, n in (("p99", 99), ("p100", 100), ("p101", 101)):
        pt += [{"playlist_id": pid, "track_id": f"{pid}-{i}"} for i in range(n)]
    tracks = frame(spark, schemas.PLAYLIST_TRACKS, pt)
    cands = P.stream_candidates(plays(spark, []), tracks)
    got = {r.track_id.split("-")[0] for r in cands.collect()}
    assert got == {"p99", "p101"}


def test_two_spellings_give_two_rows_one_lookup(spark):
    from encore import schemas
    from tests.rows import frame

    p = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": "t", "artist_names": "A"},
                      {"listener_id": 1, "played_at": ts("2024-01-01T00:00:01"), "track_id": "t", "artist_names": "A,B"}])
    resp = responses(spark, [{"kind": "song_id", "key": "t", "body": {"object": {"uuid": "u1"}}},
                             {"kind": "audience", "key": "u1", "body": {"items": [{"plots": [{"value": 7}]}]}}])
    unfetched = P.unfetched_tracks(P.stream_candidates(p, frame(spark, schemas.PLAYLIST_TRACKS, [])),
                                   frame(spark, schemas.STREAM_COUNTS, []))
    lookups = P.stream_count_lookups(unfetched, R.song_id_lookup(resp), R.audience_counts(resp))
    assert lookups.count() == 1
    rows = P.stream_count_rows(unfetched, lookups, F.current_timestamp())
    assert sorted(r.artist_names for r in rows.collect()) == ["A", "A,B"]


def test_audience_count_by_position_and_null_cases(spark):
    resp = responses(spark, [
        {"kind": "audience", "key": "u1", "body": {"items": [{"plots": [{"value": 5}, {"value": 9}]}]}},
        {"kind": "audience", "key": "u2", "body": {"items": []}},
        {"kind": "audience", "key": "u3", "body": {"items": [{"plots": []}]}},
        {"kind": "audience", "key": "u4", "status": 500, "body": "oops"},
    ])
    got = {r.uuid: r.stream_count for r in R.audience_counts(resp).collect()}
    assert got == {"u1": 5, "u2": None, "u3": None, "u4": None}


def test_page_concatenation_stops_at_failed_page(spark):
    def items(n):
        return [{"added_at": "2020-01-01T00:00:00Z", "item": track(f"t{n}")}]

    resp = responses(spark, [
        {"kind": "playlist_page", "key": "p", "page_no": 0, "body": {"items": items(0), "next": "x"}},
        {"kind": "playlist_page", "key": "p", "page_no": 1, "status": 500, "body": "err"},
        {"kind": "playlist_page", "key": "p", "page_no": 2, "body": {"items": items(2), "next": None}},
        {"kind": "playlist_page", "key": "q", "page_no": 0, "status": 502, "body": "<html>"},
    ])
    rows = {(r.playlist_id, r.pos): r.complete for r in R.playlist_page_items(resp).collect()}
    assert rows == {("p", 0): False, ("q", None): False}


def test_streaks_rows_frame_and_null_names(spark):
    rows = [("A", "2024-01-01T00:00:01", "a"), ("A", "2024-01-01T00:00:02", "a"), ("B", "2024-01-01T00:00:02", "b"),
            ("B", "2024-01-01T00:00:03", "b"), ("B", "2024-01-01T00:00:04", "b"),
            (None, "2024-01-01T00:00:05", "n"), (None, "2024-01-01T00:00:06", "n")]
    df = plays(spark, [{"listener_id": 1, "played_at": ts(t), "track_id": tid, "track_name": n, "artist_name": "X"}
                       for n, t, tid in rows])
    got = {r.track_name: r.max_consecutive_plays for r in S.longest_streaks(df).collect()}
    assert got == {"A": 2, "B": 3, None: 1}


@pytest.mark.parametrize("bucket", [1, 2, 3600, 86400 * 365])
def test_bucketed_runs_equal_any_bucket_size(spark, sf_dir, bucket):
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    base = S.play_runs(p, bucket_seconds=3600).exceptAll(S.play_runs(p, bucket_seconds=bucket))
    assert base.count() == 0


def test_run_lengths_sum_to_play_counts(spark, sf_dir):
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    sums = S.run_lengths(p).groupBy("listener_id").agg(F.sum("streak").alias("n"))
    diff = sums.join(A.total_plays(p), "listener_id").where(F.col("n") != F.col("plays"))
    assert diff.count() == 0


def test_migration_keeps_rows_and_drops_stale_columns(spark, sf_dir, scratch):
    from encore import schemas
    from encore.plans.migrate import migrate_plays
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    old = p.drop("artist_genres").withColumn("shuffle", F.lit(True)).withColumn("skipped", F.lit(False))
    old.write.parquet(f"{scratch}/old")
    out = migrate_plays(spark, f"{scratch}/old", f"{scratch}/new")
    assert out.columns == schemas.PLAYS.fieldNames()
    assert out.where(F.col("artist_genres").isNotNull()).count() == 0
    assert out.drop("artist_genres").exceptAll(p.drop("artist_genres")).count() == 0
    again = migrate_plays(spark, f"{scratch}/new", f"{scratch}/again")
    assert again.exceptAll(out).count() == 0 and out.count() == again.count() == p.count()
    assert migrate_plays(spark, f"{scratch}/absent", f"{scratch}/empty").count() == 0


def test_adhoc_caps_rows_and_rejects_writes(spark):
    from encore.plans.adhoc import NotAQuery, adhoc_query

    assert adhoc_query(spark, "SELECT id FROM range(600);", max_rows=500).count() == 500
    with pytest.raises(NotAQuery):
        adhoc_query(spark, "INSERT INTO x SELECT 1")
    with pytest.raises(Exception):
        adhoc_query(spark, "WITH a AS (SELECT 1) INSERT INTO x SELECT * FROM a").collect()


@pytest.mark.parametrize("bucket", [60, 600, 86400])
def test_sessions_do_not_depend_on_bucket_size(spark, sf_dir, bucket):
    from encore.operators.sessions import listening_sessions
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    a, b = listening_sessions(p, bucket_seconds=3600), listening_sessions(p, bucket_seconds=bucket)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_session_gap_boundary(spark):
    from encore.operators.sessions import listening_sessions

    times = ["2024-01-01T00:00:00", "2024-01-01T00:30:00", "2024-01-01T01:00:01", "2024-01-01T01:00:01"]
    df = plays(spark, [{"listener_id": 1, "played_at": ts(t), "track_id": f"t{i}", "duration_s": 60.0}
                       for i, t in enumerate(times)])
    got = sorted((r.session_no, r.plays) for r in listening_sessions(df, bucket_seconds=60).collect())
    assert got == [(1, 2), (2, 2)]


def test_question_is_answered_through_the_guarded_path(spark, sf_dir):
    from encore.plans.adhoc import NotAQuery
    from encore.plans.ask import ask_listening_question, describe_tables

    seen = {}

    def writer(description, question):
        seen["d"], seen["q"] = description, question
        return "SELECT count(*) AS n FROM plays;"

    out = ask_listening_question(spark, sf_dir, 1, "  How many plays?  ", writer)
    from encore.sources.tables import read_table

    assert out.first().n == read_table(spark, sf_dir, "plays").where("listener_id = 1").count() and seen["q"] == "How many plays?" and "stream_counts(" in describe_tables()
    with pytest.raises(NotAQuery):
        ask_listening_question(spark, sf_dir, 1, "drop it", lambda d, q: "DROP TABLE plays")
    with pytest.raises(ValueError):
        ask_listening_question(spark, sf_dir, 1, "   ", writer)


def test_runs_do_not_depend_on_exchange_reuse(spark, sf_dir):
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    with_reuse = S.single_timeline_streaks(p).collect()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert S.single_timeline_streaks(p).collect() == with_reuse
        assert S.play_runs(p).count() == p.count()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_platform_sessions_name_the_hand_over(spark):
    from encore.operators.sessions import listening_sessions_by_platform

    seen = [("00:00", "phone"), ("00:30", "phone"), ("00:40", "tv"), ("01:11", "phone"), ("01:12", None), ("01:13", None), ("01:14", "tv")]
    df = plays(spark, [{"listener_id": 1, "played_at": ts(f"2024-01-01T{t}:00"), "track_id": f"t{i}", "platform": p, "duration_s": 36.0}
                       for i, (t, p) in enumerate(seen)])
    got = [(r.platform, r.plays, r.handed_from) for r in listening_sessions_by_platform(df, bucket_seconds=600).orderBy("session_no").collect()]
    assert got == [("phone", 2, None), ("tv", 1, "phone"), ("phone", 1, None), (None, 2, None), ("tv", 1, None)]


@pytest.mark.parametrize("old_first", [True, False])
def test_migration_keeps_genres_when_layouts_are_mixed(spark, scratch, old_first):
    from encore.plans.migrate import migrate_plays

    new = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": "a", "artist_genres": "jazz"}])
    parts = [new.drop("artist_genres"), new] if old_first else [new, new.drop("artist_genres")]
    for part in parts:
        part.write.mode("append").parquet(f"{scratch}/mixed")
    assert sorted(str(r.artist_genres) for r in migrate_plays(spark, f"{scratch}/mixed", f"{scratch}/out").collect()) == ["None", "jazz"]


def test_adhoc_queries_reach_the_stored_tables_only(spark, sf_dir):
    from encore.plans.adhoc import NotAllowed, adhoc_query, register_tables

    register_tables(spark, sf_dir)
    for sql in (f"SELECT * FROM parquet.`{sf_dir}/customer.parquet`", "SELECT java_method('java.lang.System', 'getenv', 'HOME') FROM plays",
                "SELECT 1 FROM plays WHERE EXISTS (SELECT 1 FROM other)", "WITH a AS (SELECT 1 FROM secret) SELECT * FROM a"):
        with pytest.raises(NotAllowed):
            adhoc_query(spark, sql)
    assert adhoc_query(spark, "WITH a AS (SELECT track_id FROM plays), b AS (SELECT * FROM a) SELECT count(*) AS n FROM b").first().n > 0


def test_ad_hoc_hours_are_utc_in_any_session(spark, sf_dir):
    from encore.plans.runs import run_adhoc_query

    sql = "SELECT hour(played_at) AS h, count(*) AS n FROM plays GROUP BY 1 ORDER BY 1"
    want = run_adhoc_query(spark, sf_dir, sql).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert run_adhoc_query(spark, sf_dir, sql).collect() == want
