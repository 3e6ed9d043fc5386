"""Which ad-hoc queries may run. The texts are made up for the test."""

import pytest

from encore.plans import adhoc

ALLOWED = [
    "SELECT count(*) FROM plays",
    "-- a note with an apostrophe: it's fine\nselect 'DROP it''s' AS d, \"x\" FROM plays;",
    "WITH a AS (SELECT * FROM plays), b(n) AS (SELECT count(*) FROM a) SELECT * FROM b",
    "SELECT * FROM playlist_tracks t JOIN playlist_snapshots s USING (playlist_id) WHERE added_at > DATE '2024-01-01'",
    "SELECT g, count(*) FROM plays LATERAL VIEW explode(split(artist_genres, ',')) x AS g GROUP BY g HAVING count(*) > 1 ORDER BY 2 LIMIT 3",
    "SELECT track_id FROM past_skips WHERE track_id IN (SELECT track_id FROM stream_counts) UNION SELECT 'a'",
    "WITH RECURSIVE r AS (SELECT 1 AS n UNION ALL SELECT n + 1 FROM r WHERE n < 3) SELECT * FROM r",
]
REFUSED = [
    "", "VALUES (1)", "DELETE FROM plays", "SELECT 1; SELECT 2", "SELECT * FROM (",
    "SELECT * FROM customer", "SELECT * FROM default.plays", "SELECT * FROM parquet.`/data/plays`",
    "SELECT * FROM IDENTIFIER('parquet.`/data/plays`')",
    "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'getenv', 'HOME') FROM plays",
    "SELECT reflect('java.lang.System', 'getenv', 'HOME') FROM plays", "SELECT system.builtin.java_method('a', 'b')",
    "SELECT TRANSFORM (track_id) USING 'cat' AS (x) FROM plays",
    "SELECT (SELECT max(c_custkey) FROM customer) FROM plays", "SELECT 1 WHERE EXISTS (SELECT 1 FROM orders)",
    "WITH customer AS (SELECT * FROM customer) SELECT * FROM customer",  # the definition reads the real table
    "WITH a AS (SELECT 1) INSERT INTO plays SELECT * FROM a", "SELECT my_function(track_id) FROM plays",
    "SELECT * FROM plays, LATERAL (SELECT * FROM region)", "SELECT replace(track_name, 'a', 'b') FROM plays",
]


@pytest.mark.parametrize("text", ALLOWED)
def test_reads_of_the_stored_tables_may_run(spark, text):
    assert adhoc.screen(spark, text)


@pytest.mark.parametrize("text", REFUSED)
def test_all_else_is_refused(spark, text):
    with pytest.raises((adhoc.NotAllowed, adhoc.NotAQuery)):
        adhoc.screen(spark, text)


def test_a_table_of_texts_is_judged_as_each_text_is(spark, monkeypatch):
    texts = [*ALLOWED, *REFUSED, *(f"SELECT 'it''s \\' {i}' FROM plays WHERE track_id = \"'\" OR 'x' = '{i}'" for i in range(50))]
    table = spark.createDataFrame([(t, "x") for t in texts] + [(None, "x")], "sql string, _kind2 string")
    calls, screen = [], adhoc.screen
    monkeypatch.setattr(adhoc, "screen", lambda s, t: calls.append(t) or screen(s, t))
    got = {r.sql: r.allowed for r in adhoc.screen_texts(table).collect()}
    assert {t for t, ok in got.items() if ok} == {*ALLOWED, *texts[-50:]} and got[None] is False
    assert len(calls) <= len(ALLOWED) + len(REFUSED) + 1  # the last fifty are one kind


def test_questions_asked_at_once_see_their_own_rows(spark, sf_dir):
    ids = [r[0] for r in spark.read.parquet(f"{sf_dir}/plays.parquet").select("listener_id").distinct().limit(2).collect()]
    first, second = (adhoc.open_tables(spark, sf_dir, listener_id=i) for i in ids)
    answers = [adhoc.adhoc_query(s, "SELECT DISTINCT listener_id FROM plays").collect() for s in (first, second, first)]
    assert [[r[0] for r in a] for a in answers] == [[ids[0]], [ids[1]], [ids[0]]]
