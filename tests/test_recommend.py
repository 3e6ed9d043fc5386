"""Recommended artists: new to the listener, and heard by listeners with similar plays."""

from collections import defaultdict

from encore.plans.recommend import _placed, recommend_artists
from tests.rows import plays, ts


def _rows(heard):
    return [{"listener_id": l, "artist_name": a, "track_id": "t", "played_at": ts("2024-01-01T00:00:00")} for l, a in heard]


def test_recommends_new_artists_of_similar_listeners(spark):
    # Made-up tastes: 3 circles of 8 listeners; everyone skips another 5 of the circle's 20 artists.
    # The artists of circle 0 have extra listeners, so that ranking by popularity alone would favour them.
    heard = [(l, f"{l % 3}-{a}") for l in range(24) for a in range(20) if (a + l // 3) % 4]
    heard += [(l, f"0-{a}") for l in range(100, 130) for a in range(20)]
    got = defaultdict(list)
    for row in recommend_artists(plays(spark, _rows(heard + heard[:50])), k=5).orderBy("listener_id", "rank").collect():
        assert row["rank"] == len(got[row.listener_id]) + 1
        got[row.listener_id].append(row.artist_name)
    known = set(heard)
    assert set(got) == {l for l, _ in heard}
    for listener, artists in got.items():
        assert len(set(artists)) == 5 and not any((listener, a) in known for a in artists)
        if listener < 24:
            assert all(a.startswith(f"{listener % 3}-") for a in artists)


def test_fewer_only_where_fewer_exist(spark):
    rows = _rows([(1, "a"), (1, "b"), (2, "b"), (2, "A"), (3, None), (None, "c"), (4, ""), (5, "a"), (5, "b"), (5, "A"), (5, "")])
    got = defaultdict(set)
    for row in recommend_artists(plays(spark, rows)).collect():
        got[row.listener_id].add(row.artist_name)
    assert got == {1: {"A", ""}, 2: {"a", ""}, 4: {"a", "b", "A"}}


def test_no_plays_give_no_recommendations(spark):
    empty = recommend_artists(plays(spark, []))
    assert empty.columns == ["listener_id", "rank", "artist_name"] and empty.count() == 0


def test_places_have_no_gaps_and_follow_the_scores(spark):
    scores = spark.range(2000).selectExpr("cast(id % 2 as int) taste_group", "cast(id as string) artist_name", "1 + id * id score")
    for group in (0, 1):
        rows = _placed(scores).where(f"taste_group = {group}").join(scores, ["taste_group", "artist_name"]).orderBy("place").collect()
        assert [r.place for r in rows] == list(range(1, 1001))
        assert all(later.score < 1.1 * row.score for row, later in zip(rows, rows[1:]))
