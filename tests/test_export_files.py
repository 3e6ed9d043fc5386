"""Raw export files: one JSON array per file, audio files only, source order kept."""

import json
import os

import pytest
from encore.sources.history import scan_export_files


def _record(ts, uri, ms=1000, skipped=None):
    # Made-up export record for the test (no real listener data).
    return {"ts": ts, "platform": "linux", "ms_played": ms, "conn_country": "ZZ", "ip_addr": "192.0.2.1",
            "master_metadata_track_name": "Song", "master_metadata_album_artist_name": "Artist",
            "master_metadata_album_album_name": "Album", "track_uri": uri, "episode_uri": None,
            "reason_start": "clickrow", "reason_end": "trackdone", "shuffle": False, "skipped": skipped,
            "offline": None, "incognito_mode": False, "offline_timestamp": 0}


def _write(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        json.dump(records, f)


def test_truncated_export_file_fails(spark, scratch):
    base = os.path.join(scratch, "exports", "7")
    os.makedirs(base)
    with open(os.path.join(base, "Streaming_History_Audio_2024_0.json"), "w") as f:
        f.write('[{"ts": "2024-01-01T10:00:00Z", "track_uri": "music:track:a"}, {"ts": "2024')
    with pytest.raises(Exception):
        scan_export_files(spark, os.path.join(scratch, "exports")).collect()


def test_missing_table_reads_as_empty(spark, scratch):
    from encore import schemas
    from encore.sources.tables import scan_table

    df = scan_table(spark, os.path.join(scratch, "nothing-here"), schemas.PLAYS)
    assert df.count() == 0 and df.schema == schemas.PLAYS
