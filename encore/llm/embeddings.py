"""Near-duplicate vectors by cosine, compared in blocks within spherical k-means cells.

Equal vectors of a label are compared as one, with a count. Centroids are fitted on a
bounded sample; every vector has the cell of its nearest centroid as home. A vector also
visits each other cell that could hold a partner: the plane halfway between two centroids
separates their cells, so a partner across it is at least as far away as the plane. So
every link is found, whatever the centroids are. Cells are cut into blocks of bounded
size, and a task compares two blocks: of each, the vectors that visit the other one's
cell. Tasks report counts and stars, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import staged
from encore.llm.components import connected
from encore.llm.simhash import lowest_linked

#: Vectors the centroids are fitted on.
SAMPLE = 8_192
#: Vectors a cell should hold, and vectors in one block of a cell.
PER_CELL, PER_BLOCK = 2_000, 2_000


def spherical_kmeans(unit: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k unit centroids, started from points spread over the sample; an empty cell keeps its centroid."""
    centroids = unit[np.linspace(0, len(unit) - 1, k).astype(int)]
    for _ in range(rounds):
        home = np.argmax(unit @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _visits(unit: np.ndarray, centroids: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell of each vector, matrix of the cells that may hold a partner)."""
    near = unit @ centroids.T
    home = np.argmax(near, axis=1)
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)[home]
    reach = math.sqrt(1 - least_cosine**2) + 1e-9  # sine of the largest angle between partners
    # The small allowance covers rounding where two centroids coincide.
    visits = near[np.arange(len(unit)), home][:, None] - near <= reach * apart + 1e-12
    visits[np.arange(len(unit)), home] = True
    return home, visits


def link(vectors: DataFrame, least_cosine: float, vec_id: str = "vec_id", embedding: str = "embedding",
         label: str = "label") -> DataFrame:
    """One row per row of ``vectors`` with vec_id, n_links, component_id and kept.

    Vectors are partners if their labels are equal and not NULL and their cosine, in double
    precision, is at least ``least_cosine`` (above zero). A vector that is NULL, empty or
    zero or holds NULL or non-finite numbers has no partner, nor have vectors of different
    lengths. Rows that repeat a vec_id count as vectors of their own.
    """
    values = F.col("v")
    sound = (F.col("label").isNotNull() & (F.size(values) > 0)
             & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(values, lambda x: x != 0))
    # Vectors of another length can't be partners, so the length is part of the label.
    rows = staged(vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"),
                                 F.col(embedding).cast("array<double>").alias("v"))
                  .withColumn("label", F.when(sound, F.concat_ws(":", F.size("v"), "label"))), "vectors")
    points = staged(rows.where("label IS NOT NULL").groupBy("label", "v").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
                    .withColumn("row", F.monotonically_increasing_id()), "distinct-vectors")
    found = None
    for size, in points.select(F.size("v")).distinct().collect():
        one = _links_in(points.where(F.size("v") == size), least_cosine)
        found = one if found is None else found.unionByName(one)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    found = staged(found, "vector-links")
    counts = found.groupBy("row").agg(F.sum("n").alias("n"))
    groups = connected(found.select(F.col("row").alias("a"), F.col("lowest").alias("b"))).withColumnsRenamed({"node": "row"})
    linked = staged(points.select("row", "copies", "first").join(counts, "row", "left").join(groups, "row", "left").select(
        "row", "first", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "row").alias("component")), "vector-components")
    first = staged(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component-firsts")
    told = staged(points.select("row", "label", "v").join(linked.join(first, "component"), "row")
                  .select("label", "v", "n_links", "component_id"), "linked-vectors")
    return rows.join(told, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links_in(points: DataFrame, least_cosine: float) -> DataFrame:
    """(row, n, lowest) for distinct vectors of one length: partners found in a task, and the lowest row linked there."""

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        row, copies, unit = group.column("row").to_numpy(), group.column("copies").to_numpy(), _matrix(group.column("v"))
        lower = group.column("lower").to_numpy()
        one = np.flatnonzero(lower)
        other = one if key[1] == key[2] else np.flatnonzero(~lower)
        a, b = np.nonzero(unit[one] @ unit[other].T >= least_cosine)
        a, b = one[a], other[b]
        if key[1] == key[2]:
            a, b = a[a < b], b[a < b]
        n = np.bincount(a, copies[b], len(row)) + np.bincount(b, copies[a], len(row))
        low = lowest_linked(len(row), a, b)
        told = n > 0
        return pa.table({"row": row[told], "n": n[told].astype(np.int64), "lowest": row[low[told]]})

    return paired_blocks(points, least_cosine).groupBy("label", "low", "high").applyInArrow(compare, "row long, n long, lowest long")


def paired_blocks(points: DataFrame, least_cosine: float) -> DataFrame:
    """``points`` of one length once for each pair of blocks (low, high) in which they may have a partner.

    ``lower`` tells which of the two blocks a vector is from. A pair has at most about
    twice ``PER_BLOCK`` vectors, however many a label, a cell or its visitors have.
    """
    sizes = staged(points.groupBy("label").agg(F.count("*").alias("n")), "label-sizes")
    most = sizes.agg(F.max("n")).first()[0]
    sample = points.select("v").orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow().column("v")
    unit = _matrix(sample)
    centroids = spherical_kmeans(unit, max(1, min(len(unit) // 8, -(-most // PER_CELL))))
    per_cell = PER_CELL

    def home_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            home, visits = _visits(_matrix(b.column("v")), centroids, least_cosine)
            # A label with few vectors needs few cells, so several count as one.
            cells = np.minimum(-(-b.column("n").to_numpy() // per_cell), len(centroids))
            visited = [np.unique(np.flatnonzero(v) % k) for v, k in zip(visits, cells)]
            yield pa.record_batch([b.column("row"), b.column("v"), b.column("copies"), b.column("label"), pa.array(home % cells, pa.int32()),
                                   pa.array(visited, pa.list_(pa.int32()))], names=["row", "v", "copies", "label", "cell", "cells"])

    placed = staged(points.join(sizes, "label").select("row", "v", "copies", "label", "n").mapInArrow(
        home_cells, "row long, v array<double>, copies long, label string, cell int, cells array<int>"), "vector-cells")
    blocks = staged(placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / PER_BLOCK).cast("int").alias("blocks")), "cell-blocks")

    def number(block: Column) -> Column:
        return F.shiftleft(F.col("cell").cast("long"), 32) + block

    homes = placed.join(blocks, ["label", "cell"]).withColumn("own", number(F.pmod(F.xxhash64("row"), "blocks"))).drop("cell", "blocks")
    return homes.withColumn("cell", F.explode("cells")).join(blocks, ["label", "cell"]) \
        .withColumn("met", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), number))) \
        .select("row", "v", "copies", "label", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
                (F.col("own") <= F.col("met")).alias("lower"))
