"""Ranked search for whole texts, with range-maximum tables over posting lists.

Documents are indexed in segments of bounded size. In a segment, the impact of a term on the
score of each document that holds it is known, and a sparse table answers for any range of
documents what the largest impact of a term is. The sum of these answers over a query's terms
bounds the score of every document in the range, so the search goes best first:

- the ranges with the highest bounds are split at the document with the largest impact,
- that document is scored in full, and both remaining parts get bounds of their own,
- ranges that cannot reach the best documents found so far are dropped.

A task carries the best documents of a query from segment to segment, so later segments are
searched against a high mark. All documents count for the statistics and can be found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import staged

#: Documents and postings of a segment (documents fit 16 bits), queries searched at once, and ranges split at a time.
SEGMENT_DOCS, SEGMENT_POSTINGS, QUERIES, WIDTH = 8192, 500_000, 20_000, 128
#: Stands for a NULL doc_id, which ranks last among equal scores.
_NO_ID = (1 << 63) - 1
#: Lower-cases A-Z and turns ASCII characters that are neither letters nor digits into spaces.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(_FOLD).split()


def _segments(vocabulary: dict[bytes, int]):
    """Index a partition's documents; a row holds the postings of one segment by term."""
    names = ["n_docs", "n_terms", "terms", "sizes", "ids", "lengths", "places", "counts"]

    def close(docs: list[tuple[int, int, Counter]]) -> pa.RecordBatch:
        # Documents with one main term lie together: they share a language and subject, which keeps bounds tight.
        docs.sort(key=lambda d: (max(d[2], key=d[2].get, default=-1), d[1]))
        term, place, count = (np.fromiter(values, np.int64) for values in (
            (t for d in docs for t in d[2]), (i for i, d in enumerate(docs) for _ in d[2]), (n for d in docs for n in d[2].values())))
        order = np.lexsort((place, term))
        own, sizes = np.unique(term, return_counts=True)
        row = [sum(d[1] > 0 for d in docs), sum(d[1] for d in docs), own.tolist(), sizes.tolist(),
               np.array([d[0] for d in docs], "<i8").tobytes(), np.array([d[1] for d in docs], "<i8").tobytes(),
               place[order].astype("<u2").tobytes(), count[order].astype("<u4").tobytes()]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.columns[0], batch.columns[1]):
                own = terms(text.as_py())
                found = Counter(map(vocabulary.get, own))
                found.pop(None, None)
                docs.append((_NO_ID if (i := doc_id.as_py()) is None else i, len(own), found))
                size += len(found)
                if len(docs) == SEGMENT_DOCS or size > SEGMENT_POSTINGS:
                    yield close(docs)
                    docs, size = [], 0
        if docs:
            yield close(docs)

    return index, "n_docs long, n_terms long, terms array<int>, sizes array<int>, ids binary, lengths binary, places binary, counts binary"


class Segment:
    """Posting lists with impacts, and a sparse table of the largest impact in any range of a list."""

    def __init__(self, terms: list[int], sizes: list[int], ids: np.ndarray, lengths: np.ndarray, places: np.ndarray,
                 counts: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.places = ids, places.astype(np.int64)
        self.end = np.cumsum(sizes)
        self.start = self.end - sizes
        self.at = {t: i for i, t in enumerate(terms)}
        norm = 50 + 50 * lengths * n_docs // max(n_terms, 1)
        tf = counts.astype(np.int64)
        self.impact = np.repeat(weights[terms], sizes) * (1_000_000_000 * tf // (1000 * tf + 20 * norm[self.places]))
        levels = [np.arange(len(tf), dtype=np.int32)]
        while 2 << (len(levels) - 1) <= max(sizes, default=0):
            last, half = levels[-1], 1 << (len(levels) - 1)
            a, b = last, np.concatenate([last[half:], last[len(last) - half:]])
            levels.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.best = np.stack(levels)

    def search(self, query: list[int], found: "Best") -> None:
        """Offer ``found`` every document that could be among the best for the terms of ``query``."""
        own = [self.at[t] for t in query if t in self.at]
        if not own:
            return
        n = len(self.ids)
        rank = np.zeros((len(own), n + 1), np.int32)  # postings of a term before each document
        for r, t in enumerate(own):
            rank[r, self.places[self.start[t]: self.end[t]] + 1] = 1
        rank = np.cumsum(rank, axis=1, dtype=np.int32) + self.start[own][:, None]

        def bounds(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The highest possible score in each range and the document with the largest impact."""
            i, j = rank[:, low], rank[:, high]
            some = j > i
            level = _LOG[np.where(some, j - i, 1)]
            a, b = self.best[level, np.where(some, i, 0)], self.best[level, np.where(some, j - (1 << level), 0)]
            x, y = self.impact[a], self.impact[b]
            top = np.where(some, np.maximum(x, y), 0)
            widest = np.argmax(top, axis=0)
            column = np.arange(len(low))
            return top.sum(axis=0), self.places[np.where(x >= y, a, b)[widest, column]]

        low, high = np.array([0]), np.array([n])
        bound, middle = bounds(low, high)
        while True:
            open_ones = np.flatnonzero(bound >= found.mark)
            if not len(open_ones):
                return
            low, high, bound, middle = low[open_ones], high[open_ones], bound[open_ones], middle[open_ones]
            order = np.argpartition(-bound, WIDTH) if len(bound) > WIDTH else np.arange(len(bound))
            chosen, rest = order[:WIDTH], order[WIDTH:]
            at = middle[chosen]
            i = rank[:, at]
            held = rank[:, at + 1] > i
            found.offer((self.impact[np.where(held, i, 0)] * held).sum(axis=0), self.ids[at])
            new_low, new_high = np.concatenate([low[chosen], at + 1]), np.concatenate([at, high[chosen]])
            some = new_high > new_low
            new_low, new_high = new_low[some], new_high[some]
            new_bound, new_middle = bounds(new_low, new_high)
            low, high = np.concatenate([low[rest], new_low]), np.concatenate([high[rest], new_high])
            bound, middle = np.concatenate([bound[rest], new_bound]), np.concatenate([middle[rest], new_middle])


_LOG = np.array([max(i.bit_length() - 1, 0) for i in range(SEGMENT_DOCS + 1)], np.int32)


class Best:
    """The ``k`` best documents so far: highest score first, then lowest id."""

    def __init__(self, k: int):
        self.k, self.mark = k, 1  # scores below the mark are of no use
        self.scores = self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.mark
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.k:
                self.mark = int(self.scores[-1])


def _search_some(docs: DataFrame, queries: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    wanted = [list(dict.fromkeys(terms(text))) for _, text in queries]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for own in wanted for t in own))}
    numbers = [[vocabulary[t] for t in own] for own in wanted]
    index, schema = _segments(vocabulary)
    segments = staged(docs.mapInArrow(index, schema), "search-segments")
    n_docs, n_terms = segments.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = segments.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).groupBy("t.terms").agg(F.sum("t.sizes"))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in held.collect():  # one row for each term of the queries at most
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in numbers]
        for batch in batches:
            for i in range(len(batch)):
                row = [column[i] for column in batch.columns]
                arrays = [np.frombuffer(v.as_py(), kind) for v, kind in zip(row[2:], ("<i8", "<i8", "<u2", "<u4"))]
                segment = Segment(row[0].as_py(), row[1].as_py(), *arrays, weights, n_docs, n_terms)
                for query, found in zip(numbers, best):
                    segment.search(query, found)
        rows = [(i, b.ids, b.scores) for i, b in enumerate(best) if len(b.ids)]
        if rows:
            ids = np.concatenate([r[1] for r in rows])
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, own, _ in rows for _ in own], pa.int32()), pa.array(ids, mask=ids == _NO_ID),
                 pa.array(np.concatenate([r[2] for r in rows]))], names=["query", "doc_id", "score"])

    found = segments.select("terms", "sizes", "ids", "lengths", "places", "counts").mapInArrow(search, "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for the text of each item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A
    document's score grows with the occurrences of the item's terms and their rarity, and
    falls with its length. Equal scores are ranked by doc_id, NULL last. NULL texts have no
    terms. Equal items are one; items with one id and different texts are ranked each by
    itself. Items without terms in common with any document, and all items of an empty corpus,
    have no rows. Large sets of items are searched in parts, each over all documents.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = items.count() // QUERIES + 1
    dealt = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    return reduce(DataFrame.unionByName, (
        _search_some(docs, [(r["item_id"], r["text"]) for r in dealt.where(F.col("part") == i).collect()], k) for i in range(parts)))
