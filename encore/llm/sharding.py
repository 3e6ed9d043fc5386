"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hashes; a key belongs to the next point
clockwise. No shard takes more than its capacity: keys that find their shard full
continue clockwise to the next point whose shard has room. Which keys overflow is
decided per arc between two points, from counts alone, so the driver only sees one
number per arc; a key's place within its arc then tells it where it ends up.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import fresh, staged

#: Places on the ring; a virtual node and a key's hash each fall on one of them.
PLACES = 1 << 14
#: Parts of an arc that are numbered separately, so that no task sorts a whole arc.
PARTS = 64


def ring(n_shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node in ring order; two nodes on one place leave it to the lower shard."""
    points: dict[int, int] = {}
    for shard in range(n_shards):
        for point in range(points_per_shard):
            points.setdefault(xxhash.xxh64_intdigest(f"shard {shard} point {point}") % PLACES, shard)
    return sorted(points.items())


def capacities(total: int, n_shards: int, headroom: float) -> list[int]:
    """Rows each shard may take: an even share, plus ``headroom`` of it."""
    if headroom == 0:
        return [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    return [-(-int(total * (1 + headroom)) // n_shards) + 1] * n_shards


def place(counts: Sequence[int], owners: Sequence[int], room: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Where the keys of each arc go: (arc, first rank, end rank, shard, first slot).

    All arcs offer their keys to their own point first. Keys left over move on to the
    next point together, one step at a time, until every key has a place.
    """
    room, used, placed = list(room), [0] * len(room), []
    waiting = {a: 0 for a, n in enumerate(counts) if n}  # arc -> first rank without a place
    for step in range(len(owners)):
        for arc in list(waiting):
            shard = owners[(arc + step) % len(owners)]
            first = waiting[arc]
            n = min(room[shard], counts[arc] - first)
            if n:
                placed.append((arc, first, first + n, shard, used[shard]))
                room[shard] -= n
                used[shard] += n
            if first + n == counts[arc]:
                del waiting[arc]
            else:
                waiting[arc] = first + n
        if not waiting:
            break
    return placed


def assign(docs: DataFrame, key: str, n_shards: int, points_per_shard: int = 64, headroom: float = 0.1,
           tie: Sequence[str] = ()) -> DataFrame:
    """``docs`` with the columns shard (0 to n_shards - 1) and slot (its place in the shard, gapless from 0).

    With ``headroom`` zero the shards' row counts differ by one at most. ``tie`` names more
    columns that order and spread rows with equal or NULL keys. Columns named shard or slot
    are replaced. ``docs`` is read twice; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    nodes = ring(n_shards, points_per_shard)
    arc, part, rank, start, moves = fresh(docs, "arc", "part", "rank", "start", "moves")
    # The arc of every place, as one text constant: the index of the next node clockwise.
    places = [place for place, _ in nodes]
    arcs = F.split(F.lit(",".join(str(bisect.bisect_left(places, p) % len(nodes)) for p in range(PLACES))), ",").cast("array<int>")

    keyed = (docs.drop("shard", "slot").withColumn(start, F.xxhash64(key))
             .withColumn(arc, F.get(arcs, F.pmod(F.col(start), F.lit(PLACES)).cast("int")))
             .withColumn(part, F.pmod(F.xxhash64(key, *tie, F.lit(1)), F.lit(PARTS)).cast("int")))
    counts = staged(keyed.groupBy(F.col(arc).alias("arc"), F.col(part).alias("part")).count(), "shard-counts")
    per_arc = [0] * len(nodes)
    for row in counts.groupBy("arc").agg(F.sum("count")).collect():  # one row per virtual node
        per_arc[row[0]] = row[1]
    placed = place(per_arc, [s for _, s in nodes], capacities(sum(per_arc), n_shards, headroom))

    plan = spark.createDataFrame(placed, "arc int, first long, last long, shard int, slot long").groupBy("arc").agg(
        F.collect_list(F.struct("first", "last", "shard", "slot")).alias(moves))
    before = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).join(plan, "arc")
    offsets = offsets.select(F.col("arc").alias(arc), F.col("part").alias(part), F.col("offset").alias(f"{start}_offset"), moves)
    within = Window.partitionBy(arc, part).orderBy(start, key, *tie)
    return (keyed.withColumn(rank, F.row_number().over(within) - 1).join(offsets, [arc, part])
            .withColumn(rank, F.col(rank) + F.col(f"{start}_offset"))
            .withColumn(moves, F.filter(moves, lambda m: (m["first"] <= F.col(rank)) & (F.col(rank) < m["last"]))[0])
            .withColumns({"shard": F.col(f"{moves}.shard"), "slot": F.col(f"{moves}.slot") + F.col(rank) - F.col(f"{moves}.first")})
            .drop(arc, part, rank, start, moves, f"{start}_offset"))
