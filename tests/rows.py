"""Builders for small made-up rows in the declared table schemas."""

from __future__ import annotations

import datetime as dt
import json

from encore import schemas


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime (the session runs in UTC)."""
    return dt.datetime.fromisoformat(text.replace("Z", ""))


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def plays(spark, rows):
    return frame(spark, schemas.PLAYS, rows)


def skips(spark, rows):
    return frame(spark, schemas.PAST_SKIPS, rows)


def raw(spark, rows):
    base = {"listener_id": 1, "src_file": "exports/1/Streaming_History_Audio_2024_0.json",
            "ts": "2024-01-01T10:00:00Z", "track_uri": "music:track:x", "ms_played": 1000}
    filled = []
    for i, r in enumerate(rows):
        row = dict(base, src_pos=i)
        row.update(r)
        filled.append(row)
    return frame(spark, schemas.HISTORY_RAW, filled)


def responses(spark, rows):
    base = {"run_id": 1, "page_no": 0, "attempt": 1, "status": 200, "received_at": ts("2026-01-01T00:00:00")}
    out = []
    for r in rows:
        row = dict(base)
        row.update(r)
        if isinstance(row.get("body"), (dict, list)):
            row["body"] = json.dumps(row["body"])
        out.append(row)
    return frame(spark, schemas.API_RESPONSES, out)


def track(tid, name="Song", ms=200000, artists=(("a1", "Artist"),), album="Album", release="2020"):
    return {"id": tid, "name": name, "duration_ms": ms, "explicit": False,
            "album": {"name": album, "release_date": release, "album_type": "album"},
            "artists": [{"id": i, "name": n} for i, n in artists]}
