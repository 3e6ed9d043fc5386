"""The paced lookup fetcher: one call chain per distinct key, one retry after 429."""

from encore.sources.lookup import lookup_by_key


def make_stand_in(folder):
    """A made-up service for the test: "busy" keys answer 429 once, "down" keys always 429."""

    def stand_in(key):
        import os

        marker = os.path.join(folder, key)
        if key.startswith("down"):
            return 429, '{"error": 429}', 0.0
        if key.startswith("busy") and not os.path.exists(marker):
            open(marker, "w").close()
            return 429, '{"error": 429}', 0.0
        return 200, '{"id": "%s"}' % key, None

    return stand_in


def test_each_key_once_with_one_retry(spark, scratch):
    keys = spark.createDataFrame([("a",), ("a",), ("busy-1",), ("down-1",), (None,)], "key string")
    rows = lookup_by_key(keys, "track", make_stand_in(scratch), run_id=9, partitions=2, delay_s=0.0).collect()
    got = sorted((r.key, r.attempt, r.status) for r in rows)
    assert got == [("a", 1, 200), ("busy-1", 1, 429), ("busy-1", 2, 200), ("down-1", 1, 429), ("down-1", 2, 429)]
    assert {r.run_id for r in rows} == {9} and {r.kind for r in rows} == {"track"}


def test_landed_rows_resolve_like_service_answers(spark, scratch):
    from encore.sources.responses import resolve_lookups

    keys = spark.createDataFrame([("b",), ("down-2",)], "key string")
    landed = lookup_by_key(keys, "track", make_stand_in(scratch), run_id=1, partitions=1, delay_s=0.0)
    landed.write.parquet(f"{scratch}/landed")
    got = {r.key: r.resolved for r in resolve_lookups(spark.read.parquet(f"{scratch}/landed"), ["track"]).collect()}
    assert got == {"b": True, "down-2": False}


def test_calls_of_a_partition_are_paced(spark, scratch):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(4)], "key string")
    times = sorted(r.received_at for r in lookup_by_key(keys, "track", make_stand_in(scratch), run_id=1, partitions=1, delay_s=0.2).collect())
    assert all((b - a).total_seconds() >= 0.2 for a, b in zip(times, times[1:]))


def test_answers_of_one_round_are_the_keys_of_the_next(spark, scratch):
    import json
    import os

    from encore.sources.lookup import fetch_stream_counts
    from tests.rows import frame, plays, ts
    from encore import schemas

    # A made-up provider: tracks a and b are one song, c has none, d answers 429, e an unreadable body.
    songs = {"a": (200, '{"object": {"uuid": "u1"}}'), "b": (200, '{"object": {"uuid": "u1"}}'), "c": (200, '{"object": {"uuid": ""}}'),
             "d": (429, None), "e": (200, "{cut")}

    def call(folder, answers):
        def service(key):
            import time

            with open(os.path.join(folder, f"{key}-{time.time_ns()}"), "w"):
                return (*answers.get(key, (404, None)), 0.0)
        return service

    tracks = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": t} for t in "aabcdez"])
    counts = frame(spark, schemas.STREAM_COUNTS, [{"track_id": "z"}])
    landed = fetch_stream_counts(
        spark, tracks, frame(spark, schemas.PLAYLIST_TRACKS, []), counts, frame(spark, schemas.API_RESPONSES, [{"run_id": 6}]),
        call(scratch, songs), call(scratch, {"u1": (200, json.dumps({"items": []}))}), f"{scratch}/landed", partitions=1,
        delay_s=0.1, missing_delay_s=0.3).collect()
    assert sorted((r.kind, r.key, r.attempt, r.status) for r in landed) == [
        ("audience", "u1", 1, 200), ("song_id", "a", 1, 200), ("song_id", "b", 1, 200), ("song_id", "c", 1, 200), ("song_id", "d", 1, 429),
        ("song_id", "e", 1, 200)]
    assert {r.run_id for r in landed} == {7}
    calls = sorted(name.split("-")[0] for name in os.listdir(scratch) if name != "landed")
    assert calls == ["a", "b", "c", "d", "e", "u1"]  # each key was called once
    times = sorted((r.received_at, r.key) for r in landed if r.kind == "song_id")
    for (before, key), (after, _) in zip(times, times[1:]):
        assert (after - before).total_seconds() >= (0.1 if key in "ab" else 0.3)


def test_the_service_says_how_long_to_wait_before_a_retry(spark):
    def service(key):
        return 429, None, 0.4

    keys = spark.createDataFrame([("k",)], "key string")
    first, second = sorted(r.received_at for r in lookup_by_key(keys, "artist", service, run_id=1, partitions=1, delay_s=0.0).collect())
    assert (second - first).total_seconds() >= 0.4


def test_a_call_gets_the_newest_landed_answers_of_its_own_key(spark, scratch):
    from encore import schemas
    from encore.sources.lookup import fetch_stream_counts
    from tests.rows import frame, plays, responses, ts

    # Made-up answers of earlier runs: a was asked in two runs, the newest one twice; b never; c is not asked now.
    landed = responses(spark, [
        {"kind": "song_id", "key": "a", "run_id": 2, "body": "old"},
        {"kind": "song_id", "key": "a", "run_id": 3, "attempt": 2, "body": {"object": {"uuid": "u1"}}},
        {"kind": "song_id", "key": "a", "run_id": 3, "status": 429, "body": None},
        {"kind": "song_id", "key": "a", "run_id": 3, "page_no": 1, "attempt": 3, "body": "next page"},
        {"kind": "song_id", "key": "c", "run_id": 3, "body": "not asked"},
        {"kind": "audience", "key": "u1", "run_id": 1, "body": "heard"}])

    tracks = plays(spark, [{"listener_id": 1, "played_at": ts("2024-01-01T00:00:00"), "track_id": t} for t in "ab"])
    none = [frame(spark, schema, []) for schema in (schemas.PLAYLIST_TRACKS, schemas.STREAM_COUNTS)]

    def song(key, earlier):
        assert earlier == ([(1, 429, None), (2, 200, '{"object": {"uuid": "u1"}}')] if key == "a" else [])
        return *(earlier[-1][1:] if earlier else (404, None)), None

    def audience(key, earlier):
        return 200, repr(earlier), None

    got = fetch_stream_counts(spark, tracks, *none, landed, song, audience, f"{scratch}/landed", partitions=2, delay_s=0.0,
                              missing_delay_s=0.0, with_earlier=True).collect()
    assert sorted((r.kind, r.key, r.status, r.body) for r in got if r.key != "b") == [
        ("audience", "u1", 200, "[(1, 200, 'heard')]"), ("song_id", "a", 200, '{"object": {"uuid": "u1"}}')]
    assert [(r.status, r.body) for r in got if r.key == "b"] == [(404, None)]
