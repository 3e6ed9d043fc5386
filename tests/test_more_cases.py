"""Further edge cases: cursor versus stream for old items, corrupt state, empty playlist changes, imports."""

import importlib
import os
import pkgutil

import pytest

from encore import schemas
from encore.sources.tables import scan_table
from tests.rows import plays


def test_corrupt_state_table_raises(spark, scratch):
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "wb") as f:
        f.write(b"not a parquet file")
    with pytest.raises(Exception):
        scan_table(spark, f"{scratch}/broken", schemas.PLAYS).collect()


def test_every_library_module_imports_on_its_own():
    import encore

    names = [m.name for m in pkgutil.walk_packages(encore.__path__, "encore.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windowed_report_equals_sectioned_report(spark, data_root, folder):
    from encore.plans.report import _sections, listening_report
    from encore.sources.tables import read_table

    p = read_table(spark, f"{data_root}/{folder}", "plays")
    a, b = listening_report(p), _sections(p, ["listener_id"], 5, "UTC")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_whole_table_ranking_equals_grouped_ranking_without_groups(spark, sf_dir):
    from encore.operators.analytics import all_listeners_top_artists, top_artists
    from encore.sources.tables import read_table

    p = read_table(spark, sf_dir, "plays")
    a = all_listeners_top_artists(p)
    b = top_artists(p, by=())
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.select("rank", "artist_name", "plays").collect()))
