"""SimHash near-duplicates, found with vantage-point trees over Hamming distance.

Documents become 64-bit fingerprints of their word shingles; equal fingerprints are
one point. A vantage-point tree, fitted on a bounded sample, cuts the points into
shards: a point is inside a node's ball or outside it. Two points at most ``max_bits``
apart can be on different sides only if the outer one lies within ``max_bits`` of the
ball (triangle inequality), so those points visit the inner shard too, and every
close pair meets in one shard. There the same tree goes on until few points are left,
which are compared outright. Shards report a star for each group of linked points,
never all of its pairs, and the stars are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import staged
from encore.llm.components import connected

#: Fingerprints the top of the tree is fitted on, and how many of them a shard holds at least.
SAMPLE, SAMPLE_PER_SHARD = 20_000, 8
#: Distinct fingerprints a shard should hold, and how many are compared outright.
PER_SHARD, OUTRIGHT = 8_000, 1_000
SEED = 42


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """The majority bits of the XXH64 hashes of a text's shingles (A-Z in lower case), as a signed long.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """The fingerprint of every text; NULL counts as a text without words."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return compute(text)


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def choose_ball(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that split the points while few lie just outside the ball; None if none does."""
    best = None
    for vantage in points[:: max(1, len(points) // 12)]:
        within = np.cumsum(np.bincount(_distance(points, vantage), minlength=66 + max_bits))
        for radius in range(65):
            inner, visitors = within[radius], within[radius + max_bits] - within[radius]
            larger = max(inner + visitors, len(points) - inner)
            cost = larger + visitors
            if larger <= 0.85 * len(points) and (best is None or cost < best[0]):
                best = (cost, vantage, radius)
    return best and best[1:]


def fit_tree(sample: np.ndarray, n_shards: int, max_bits: int) -> list:
    """Nested [vantage, radius, inside, outside]; a leaf is an empty list."""
    ball = choose_ball(sample, max_bits) if n_shards > 1 and len(sample) >= 2 * SAMPLE_PER_SHARD else None
    if ball is None:
        return []
    inside = _distance(sample, ball[0]) <= ball[1]
    return [*ball, fit_tree(sample[inside], n_shards // 2, max_bits), fit_tree(sample[~inside], n_shards - n_shards // 2, max_bits)]


def route(points: np.ndarray, tree: list, max_bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its points), visitors included."""
    if not len(points):
        return
    if not tree:
        yield shard, points
        return
    vantage, radius, inside, outside = tree
    distance = _distance(points, vantage)
    yield from route(points[distance <= radius + max_bits], inside, max_bits, 2 * shard)
    yield from route(points[distance > radius], outside, max_bits, 2 * shard + 1)


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n points the lowest point of its component under the links a-b."""
    low = np.arange(n)
    while True:
        nearer = np.minimum(low[a], low[b])
        after = low.copy()
        np.minimum.at(after, a, nearer)
        np.minimum.at(after, b, nearer)
        np.minimum.at(after, low[a], nearer)
        np.minimum.at(after, low[b], nearer)
        after = after[after]
        if np.array_equal(after, low):
            return low
        low = after


def links(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stars that connect all points at most ``max_bits`` apart (distinct points)."""
    ball = choose_ball(points, max_bits) if len(points) > OUTRIGHT else None
    if ball is not None:
        distance = _distance(points, ball[0])
        yield from links(points[distance <= ball[1] + max_bits], max_bits)
        yield from links(points[distance > ball[1]], max_bits)
        return
    low = np.arange(len(points))
    for start in range(0, len(points), OUTRIGHT):
        block = points[start: start + OUTRIGHT]
        a, b = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, start:]) <= max_bits)
        later = a < b
        # What earlier blocks have linked counts as links, so the labels stay right.
        low = lowest_linked(len(points), np.concatenate([a[later] + start, np.arange(len(points))]), np.concatenate([b[later] + start, low]))
    moved = low != np.arange(len(points))
    yield points[moved], points[low[moved]]


def group(docs: DataFrame, fingerprint: str = "fingerprint", doc_id: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """``docs`` with the column component_id: the smallest doc_id reachable over fingerprints at most ``max_bits`` apart.

    ``docs`` is read several times, so pass a stored table with the fingerprints. Rows with
    equal fingerprints are always together; an empty table gives an empty result.
    """
    docs = docs.drop("component_id")
    points = staged(docs.groupBy(F.col(fingerprint).alias("point")).agg(F.min(doc_id).alias("first")), "fingerprints")
    sample = np.array([r[0] for r in points.select("point").orderBy(F.xxhash64("point")).limit(SAMPLE).collect()], np.int64)
    tree = fit_tree(sample.view(np.uint64), -(-points.count() // PER_SHARD), max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own in route(batch.column(0).to_numpy().view(np.uint64), tree, max_bits):
                yield pa.record_batch({"shard": np.full(len(own), shard), "point": own.view(np.int64)})

    def link(shard: pa.Table) -> pa.Table:
        stars = [*links(shard.column("point").to_numpy().view(np.uint64), max_bits)]
        a, b = (np.concatenate([s[i] for s in stars]).view(np.int64) for i in (0, 1))
        return pa.table({"a": a, "b": b})

    edges = points.select("point").mapInArrow(deal, "shard long, point long").groupBy("shard").applyInArrow(link, "a long, b long")
    linked = connected(edges)
    classes = points.join(linked.withColumnRenamed("node", "point"), "point", "left").select(
        "point", "first", F.coalesce("component", "point").alias("component"))
    firsts = staged(classes.groupBy("component").agg(F.min("first").alias("component_id")), "component-firsts")
    named = staged(classes.join(firsts, "component").select(F.col("point").alias(fingerprint), "component_id"), "components")
    return docs.join(named, fingerprint)
