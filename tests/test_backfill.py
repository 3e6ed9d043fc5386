"""Backfills of stored plays: which rows they fill, and which month folders they write."""

import os
import re

from encore import schemas
from encore.plans import backfill
from encore.plans.storage import append_events, months_in, read_layers
from tests.helpers import rows_of
from tests.rows import plays, responses, track, ts


def _stored(spark, path):
    """Made-up plays of three months: one waits for its artist, one for genres, one for nothing."""
    append_events(plays(spark, [
        {"listener_id": 1, "played_at": ts("2024-01-05T10:00:00"), "track_id": "t1"},
        {"listener_id": 1, "played_at": ts("2024-02-05T10:00:00"), "track_id": "t2", "primary_artist_id": "a2", "artist_name": "B"},
        {"listener_id": 1, "played_at": ts("2024-03-05T10:00:00"), "track_id": "t3", "primary_artist_id": "a3", "artist_genres": ""},
        {"listener_id": 2, "played_at": ts("2024-03-06T10:00:00"), "track_id": "t4", "primary_artist_id": "A2"},
    ]), path, partitioned=True)
    return path


ANSWERS = [
    {"kind": "track", "key": "t1", "body": track("t1", artists=[("a1", "A")])},
    {"kind": "artist", "key": "a1", "body": {"id": "a1", "name": "A", "genres": []}},
    {"kind": "artist", "key": "a2", "body": {"id": "a2", "name": "B", "genres": ["folk", "jazz"]}},
    {"kind": "artist", "key": "a3", "body": {"id": "a3", "name": "C", "genres": ["pop"]}},
    {"kind": "artist", "key": "A2", "status": 404},
]


def _values(table, column):
    return {r.track_id: r[column] for r in table.select("track_id", column).collect()}


def test_only_months_that_an_answer_changes_are_written(spark, scratch):
    base, first, second, third = (_stored(spark, f"{scratch}/plays"), *(f"{scratch}/layer{i}" for i in range(3)))
    answers = responses(spark, ANSWERS)
    files = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(base) for f in names}

    after = backfill.backfill(spark, base, answers, first)
    assert months_in(spark, first) == ["2024-01"]
    assert _values(after, "artist_name") == {"t1": "A", "t2": "B", "t3": None, "t4": None}

    after = backfill.fill_genres(spark, [base, first], answers, second)
    assert sorted(months_in(spark, second)) == ["2024-01", "2024-02"]
    assert _values(after, "artist_genres") == {"t1": "", "t2": "folk,jazz", "t3": "", "t4": None}
    assert _values(after, "artist_name")["t1"] == "A"

    again = backfill.fill_genres(spark, [base, first, second], answers, third)
    assert not os.path.exists(third)
    assert rows_of(again) == rows_of(after)
    assert {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(base) for f in names} == files


def test_layers_read_only_the_folders_they_need(spark, scratch):
    base = _stored(spark, f"{scratch}/plays")
    backfill.backfill(spark, base, responses(spark, ANSWERS), f"{scratch}/next")
    table = read_layers(spark, [base, f"{scratch}/next"], schemas.PLAYS)
    assert table.count() == 4
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*played_month", plan)


def test_a_track_without_artists_is_not_written_again(spark, scratch):
    base = _stored(spark, f"{scratch}/plays")
    empty = responses(spark, [{"kind": "track", "key": "t1", "body": track("t1", artists=[])}])
    backfill.backfill(spark, base, empty, f"{scratch}/a")
    assert months_in(spark, f"{scratch}/a") == ["2024-01"]
    backfill.backfill(spark, [base, f"{scratch}/a"], empty, f"{scratch}/b")
    assert not os.path.exists(f"{scratch}/b")
