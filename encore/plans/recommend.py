"""Recommend artists to listeners from what listeners with similar plays listen to.

Every artist starts with a random direction derived from its name. A listener takes the mean
of its artists' directions, an artist that of its listeners, and so on: after a few passes,
listeners with common artists point the same way. Each pass is two joins and two partially
aggregated means, so the work grows with the pairs of listener and artist, never with pairs of listeners.
K-means then groups the listeners, and each group ranks all artists by the listeners they have
in it and, with less weight, in similar groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.storage import write_new
from encore.session import work_path

#: Weight of a listener in one's own group; listeners of other groups weigh less, but at least 1.
FULL_WEIGHT = 10_000
#: Artists of about the same score are ranked in so many parts, so that no task sorts them all.
PARTS = 64


def _stored(df: DataFrame, name: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(write_new(df, work_path(df.sparkSession, name)))


def _direction(name: Column, width: int) -> Column:
    """A random corner of the cube from -1 to 1, the same for equal names."""
    return F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: (F.pmod(F.xxhash64(name, i), F.lit(2)) * 2 - 1).cast("double"))


def listener_tastes(heard: DataFrame, width: int = 64, passes: int = 2) -> DataFrame:
    """(listener_id, taste) from distinct (listener_id, artist_name): arrays that point alike for similar listeners."""
    def mean(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(vector_to_array(Summarizer.mean(array_to_vector("taste"))).alias("taste"))

    tastes = mean(heard.withColumn("taste", _direction(F.col("artist_name"), width)), "listener_id")
    for _ in range(passes):
        artists = mean(heard.join(tastes, "listener_id"), "artist_name")
        tastes = mean(heard.join(artists, "artist_name"), "listener_id")
    return tastes


def _group_weights(spark: SparkSession, centers: np.ndarray) -> DataFrame:
    """What a listener of group ``member_of`` counts for group ``taste_group``: one row per pair of groups."""
    unit = centers / np.linalg.norm(centers, axis=1, keepdims=True)
    weights = np.maximum(1, FULL_WEIGHT * np.clip(unit @ unit.T, 0, 1) ** 8).round().astype(int)
    return spark.createDataFrame([(a, b, int(w)) for (a, b), w in np.ndenumerate(weights)],
                                 "taste_group int, member_of int, weight long")


def _placed(scores: DataFrame) -> DataFrame:
    """Each group's artists with their place from 1, best first, without sorting a group in one task.

    Scores are compared to within an eighth of a doubling. Places before a part are known from the sizes of parts.
    """
    parts = scores.withColumns({"level": F.floor(8 * F.log2("score")), "part": F.pmod(F.xxhash64("artist_name"), F.lit(PARTS))})
    keys = ["taste_group", "level", "part"]
    sizes = parts.groupBy(*keys).agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("taste_group").orderBy(F.desc("level"), "part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*keys, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "artist_name"))
    return parts.withColumn("within", within).join(before, keys).select(
        "taste_group", "artist_name", (F.col("before") + F.col("within")).alias("place"))


def recommend_artists(plays: DataFrame, k: int = 10, groups: int = 8) -> DataFrame:
    """For every listener the ``k`` best artists they have not played, as (listener_id, rank, artist_name).

    Fewer only where fewer exist. Repeated plays count once; rows without a listener or artist
    name are left out. ``groups`` bounds the number of taste groups.
    """
    spark = plays.sparkSession
    heard = _stored(plays.select("listener_id", "artist_name").dropna().distinct(), "artists-heard")
    if heard.isEmpty():
        return heard.select("listener_id", F.lit(1).alias("rank"), "artist_name")
    tastes = _stored(listener_tastes(heard), "listener-tastes").withColumn("features", array_to_vector("taste"))
    model = KMeans(k=groups, distanceMeasure="cosine", seed=1).fit(tastes)
    members = _stored(model.transform(tastes).select("listener_id", F.col("prediction").alias("member_of")), "taste-groups")

    counts = heard.join(members, "listener_id").groupBy("member_of", "artist_name").agg(F.count("*").alias("listeners"))
    weights = _group_weights(spark, np.array(model.clusterCenters()))
    scores = counts.join(weights, "member_of").groupBy("taste_group", "artist_name").agg(
        F.sum(F.col("listeners") * F.col("weight")).alias("score"))

    # Among the first k + n places there are k new artists for a listener who has heard n.
    looked_at = F.sequence(F.lit(1).cast("long"), F.count("*") + k)
    wanted = heard.groupBy("listener_id").agg(F.explode(looked_at).alias("place")).join(members, "listener_id")
    new = wanted.withColumnRenamed("member_of", "taste_group").join(_placed(scores), ["taste_group", "place"]).join(
        heard, ["listener_id", "artist_name"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("listener_id").orderBy("place"))
    return new.withColumn("rank", rank).where(F.col("rank") <= k).select("listener_id", "rank", "artist_name")
