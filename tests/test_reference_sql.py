"""Every query with a reference SQL statement gives the same rows as DuckDB on the sf0.01 tables."""

import pytest
from encore.operators import approx
from encore.plans import backfill, runs, stream_counts
from tests.helpers import duck


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_distinct_counts_within_five_percent(spark, data_root, folder):
    from pyspark.sql import functions as F

    d = f"{data_root}/{folder}"
    exact = runs.run_unique_artists(spark, d).join(runs.run_unique_tracks(spark, d), "listener_id")
    approx_ = runs.run_approx_unique_artists(spark, d).join(runs.run_approx_unique_tracks(spark, d), "listener_id")
    both = exact.join(approx_, "listener_id", "full_outer")
    bad = both.where(
        (F.abs(F.col("artists_estimate") - F.col("artists")) > 0.05 * F.col("artists"))
        | (F.abs(F.col("tracks_estimate") - F.col("tracks")) > 0.05 * F.col("tracks"))
        | F.col("artists_estimate").isNull() | F.col("tracks").isNull()
    )
    assert bad.count() == 0
