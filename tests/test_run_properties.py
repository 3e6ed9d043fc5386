"""Run stitching equals a plain sequential scan on random timelines (many tiny buckets)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.operators.streaks import play_runs
from tests.rows import plays

SONGS = [("A", "X"), ("A", "Y"), ("B", "X"), (None, "X"), ("A", None)]
BASE = dt.datetime(2024, 1, 1)

timeline = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.integers(0, 4)),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]),
)


def brute_force(events):
    out = {}
    for listener in sorted({e[0] for e in events}):
        mine = sorted((t, song) for lst, t, song in events if lst == listener)
        prev, run = None, 0
        for t, song in mine:
            name, artist = SONGS[song]
            same = prev is not None and None not in (name, artist, *prev) and (name, artist) == prev
            new = 0 if same else 1
            run += new
            out[(listener, t)] = (new, run)
            prev = (name, artist)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=timeline, bucket=st.sampled_from([1, 3, 7]))
def test_stitched_runs_equal_sequential_scan(spark, events, bucket):
    rows = [{"listener_id": lst, "played_at": BASE + dt.timedelta(seconds=t), "track_id": f"t{t}",
             "track_name": SONGS[s][0], "artist_name": SONGS[s][1]} for lst, t, s in events]
    got = {(r.listener_id, int((r.played_at - BASE).total_seconds())): (r.is_new_run, r.run_no)
           for r in play_runs(plays(spark, rows), bucket_seconds=bucket).collect()}
    assert got == brute_force(events)
