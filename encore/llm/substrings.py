"""Removing passages that an earlier document has already, with suffix automata.

A window of ``window`` words goes if a document with a smaller id has the same words in a
row. Sending every document past an automaton of the whole corpus would take work that
grows with its square, so the reference is sharded by content: the lowest-hashed word
group in a window, its anchor, is the same wherever the window occurs. Consecutive windows
with one anchor form a run of words.

1. Anchors are gathered from all documents; those in one document only are dropped.
2. Runs with a shared anchor go to the shard of that anchor, each distinct run once per
   block of documents.
3. A shard streams its runs in order of their first document through a suffix automaton
   of the runs before them; matches of at least a window are what that document repeats.
   Any later document with an equal run repeats all of it.
4. The findings return to the blocks, which drop the words and keep the rest.

An anchor found in many blocks would make a large shard, so its windows are dealt one by
one, by all their words. Texts are never collected by key: a shard gets a common run at
most once from each block.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.automaton import SuffixAutomaton

#: Words in an anchor, text bytes in a block, and blocks an anchor may be in before its windows are dealt one by one.
ANCHOR, BLOCK_BYTES, COMMON = 5, 4_000_000, 40
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def _sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice of ``values``, the same wherever the slice lies."""
    n = 1 << max(10, len(values).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(n, int(_ODD))[: len(values)])])
    back = _powers(n, pow(int(_ODD), -1, 1 << 64))
    return _mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
_SEPARATOR = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Runs:
    """The runs of a list of texts: where they are, their anchors and hashes."""

    def __init__(self, texts: list[bytes], window: int):
        data = b"\n".join(texts) + b"\n"
        raw = np.frombuffer(data, np.uint8)
        gap = _SEPARATOR[raw]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gap]).view(np.int8)))
        self.data, self.start, self.end, self.window = data, edges[::2], edges[1::2], window
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.first_word = np.concatenate([[0], np.searchsorted(self.start, ends)])
        words = _sequence_hashes(_LETTERS[raw], self.start, self.end)

        n = len(words) - window + 1
        if n <= 0:
            self.doc = self.low = self.high = self.anchor = np.zeros(0, np.int64)
            self.hash = self.key = np.zeros(0, np.uint64)
            return
        groups = np.zeros(len(words) - ANCHOR + 1, np.uint64)
        for j in range(ANCHOR):
            groups = groups * _ODD + words[j: len(words) - ANCHOR + 1 + j]
        groups = _mixed(groups)
        place, lowest = np.arange(n), groups[:n].copy()
        for j in range(1, window - ANCHOR + 1):  # the leftmost of the lowest groups in each window
            lower = groups[j: n + j] < lowest
            place[lower], lowest[lower] = np.flatnonzero(lower) + j, groups[j: n + j][lower]
        doc = np.repeat(np.arange(len(texts)), np.diff(self.first_word))
        whole = doc[:n] == doc[window - 1:]
        begins = whole & np.concatenate([[True], (place[1:] != place[:-1]) | ~whole[:-1] | (doc[1:n] != doc[: n - 1])])
        low = np.flatnonzero(begins)
        count = np.add.reduceat(whole, low) if len(low) else low
        self.doc, self.low, self.high = doc[low], low, low + count + window - 1  # words low to high
        self.key = groups[place[low]]
        self.words = words
        self.hash = _sequence_hashes(words, self.low, self.high)

    def choose(self, anchors: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, low, high, key, hash) of the runs with shared anchors; those of common ones cut into windows."""
        at = np.minimum(np.searchsorted(anchors, self.key), max(0, len(anchors) - 1))
        shared = anchors[at] == self.key if len(anchors) else np.zeros(len(self.key), bool)
        single = shared & common[at] if len(anchors) else shared
        own = shared & ~single
        sizes = (self.high - self.low - self.window + 1)[single]
        low = np.repeat(self.low[single] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes = _sequence_hashes(self.words, low, low + self.window) if len(low) else np.zeros(0, np.uint64)
        join = lambda a, b: np.concatenate([a, b])
        return (join(self.doc[own], np.repeat(self.doc[single], sizes)), join(self.low[own], low), join(self.high[own], low + self.window),
                join(self.key[own], hashes), join(self.hash[own], hashes))


def repeated_windows(runs: Iterable[tuple[int, tuple[bytes, ...]]], window: int) -> dict[tuple[bytes, ...], tuple[int, int]]:
    """For each distinct run its first document, and as bits the windows that document repeats from smaller ones."""
    first: dict[tuple[bytes, ...], int] = {}
    for doc, words in runs:
        first[words] = min(doc, first.get(words, doc))
    if len(first) == 1:
        return {words: (doc, 0) for words, doc in first.items()}
    seen, waiting, out = SuffixAutomaton(), [], {}
    for words, doc in sorted(first.items(), key=lambda item: (item[1], item[0])):
        if waiting and waiting[0][1] != doc:  # a document does not repeat itself
            for other, _ in waiting:
                seen.add(other)
            waiting = []
        waiting.append((words, doc))
        out[words] = doc, sum(1 << (i - window + 1) for i, n in enumerate(seen.matches(words)) if n >= window)
    return out


def _binary(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


_NEVER_FIRST = (1 << 63) - 1


def _ids(column: pa.ChunkedArray) -> np.ndarray:
    return np.array([_NEVER_FIRST if i is None else i for i in column.to_pylist()], np.int64)


def _by(bucket: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, positions) for each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), order[edges[b]: edges[b + 1]]


def remove_repeats(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the words that stay joined by one space.

    NULL texts have no words. Rows with a NULL doc_id come after all others and don't
    repeat each other, nor do rows with equal ids. Within a document nothing is removed for
    repeating itself. An empty table gives an empty result. The texts are read three times.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    n_shards = 4 * n_blocks
    dealt = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        F.pmod(F.xxhash64(doc_id, text), F.lit(n_blocks)).cast("int").alias("block"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, blocks = _ids(batch.column("doc_id")), _texts(batch.column("text")), batch.column("block").to_numpy()
            edges = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
            for _, part in _by(edges, int(edges[-1]) + 1 if len(edges) else 0):
                runs = Runs([texts[i] for i in part], window)
                key, doc = runs.key, ids[part][runs.doc] if len(part) else runs.doc
                place = blocks[part][runs.doc].astype(np.int64)
                order = np.lexsort((doc, place, key))
                key, doc, place = key[order], doc[order], place[order]
                new = np.concatenate([[True], (key[1:] != key[:-1]) | (place[1:] != place[:-1])])[: len(key)]
                firsts = np.flatnonzero(new)
                several = np.maximum.reduceat(doc, firsts) != doc[firsts] if len(firsts) else firsts.astype(bool)
                key, place = key[firsts], (2 * place[firsts] + several).astype("<u4")
                rows = [(b, _binary(key[own]), _binary(place[own])) for b, own in _by((key % np.uint64(n_shards)).astype(np.int64), n_shards)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                                 names=["shard", "keys", "places"])

    def shared(group: pa.Table) -> pa.Table:
        key, place = _joined(group.column("keys"), "<u8"), _joined(group.column("places"), "<u4")
        order = np.lexsort((place, key))
        key, block, several = key[order], (place[order] >> 1).astype(np.int64), place[order] & 1
        firsts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        count = np.diff(np.append(firsts, len(key)))
        keep = np.repeat((count > 1) | (np.add.reduceat(several, firsts) > 0), count)
        common = np.repeat(count > COMMON, count)[keep]
        key, block = key[keep], block[keep]
        rows = [(b, _binary(key[own]), _binary(common[own])) for b, own in _by(block, n_blocks)]
        return pa.table({"block": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()),
                         "common": pa.array([r[2] for r in rows], pa.binary())})

    def chosen(texts: list[bytes], marks: pa.Table) -> tuple[Runs, tuple[np.ndarray, ...]]:
        keys, common = _joined(marks.column("keys"), "<u8"), _joined(marks.column("common"), "?")
        keys, at = np.unique(keys, return_index=True)
        runs = Runs(texts, window)
        return runs, runs.choose(keys, common[at])

    def send(own: pa.Table, marks: pa.Table) -> pa.Table:
        ids = _ids(own.column("doc_id"))
        runs, (doc, low, high, key, code) = chosen(_texts(own.column("text")), marks)
        order = np.lexsort((ids[doc], code)) if len(doc) else doc
        order = order[np.concatenate([[True], code[order][1:] != code[order][:-1]])[: len(order)]]
        block = own.column("block")[0].as_py() if len(own) else 0
        rows = []
        for shard, part in _by((key[order] % np.uint64(n_shards)).astype(np.int64), n_shards):
            part = order[part]
            start, end = runs.start[low[part]], runs.end[high[part] - 1]
            texts = b"".join([runs.data[a:b] for a, b in zip(start.tolist(), end.tolist())])
            rows.append((shard, block, _binary(key[part]), _binary(code[part]), _binary(ids[doc[part]]),
                         _binary((end - start).astype("<u4")), zlib.compress(texts, 1)))
        kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 5)
        return pa.Table.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                    names=["shard", "block", "keys", "codes", "docs", "sizes", "runs"])

    def judge(group: pa.Table) -> pa.Table:
        keys, codes, ids = (_joined(group.column(c), t).tolist() for c, t in (("keys", "<u8"), ("codes", "<u8"), ("docs", "<i8")))
        texts, counts = [], []
        for packed, sizes in zip(group.column("runs").to_pylist(), group.column("sizes").to_pylist()):
            data, ends = zlib.decompress(packed), np.cumsum(np.frombuffer(sizes, "<u4")).tolist()
            texts += [tuple(data[a:b].split()) for a, b in zip([0, *ends], ends)]
            counts.append(len(ends))
        by_key = defaultdict(list)
        for i, key in enumerate(keys):
            by_key[key].append(i)
        first, bits = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for members in by_key.values():
            found = repeated_windows(((ids[i], texts[i]) for i in members), window)
            for i in members:
                first[i], bits[i] = found[texts[i]]
        codes, rows, at = np.array(codes, np.uint64), [], 0
        for block, count in zip(group.column("block").to_pylist(), counts):
            part = slice(at, at := at + count)
            rows.append((block, _binary(codes[part]), _binary(first[part]), _binary(bits[part])))
        return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(
            (("block", pa.int32()), ("codes", pa.binary()), ("firsts", pa.binary()), ("bits", pa.binary())))})

    def drop(own: pa.Table, marks_and_findings: pa.Table) -> pa.Table:
        ids, texts = _ids(own.column("doc_id")), _texts(own.column("text"))
        told = marks_and_findings
        codes, first, bits = (_joined(told.column(c), t) for c, t in (("codes", "<u8"), ("firsts", "<i8"), ("bits", "<i8")))
        runs = Runs(texts, window)
        # Findings name runs by their hash; runs of common anchors were cut into windows, so both forms are looked up.
        order = np.argsort(codes)
        codes, first, bits = codes[order], first[order], bits[order]
        gone = np.zeros(len(runs.start) + 1, np.int64)

        def mark(doc: np.ndarray, low: np.ndarray, count: np.ndarray, code: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(codes, code), max(0, len(codes) - 1))
            known = codes[at] == code if len(codes) else np.zeros(len(code), bool)
            if not known.any():
                return known
            at, low, count, doc = at[known], low[known], count[known], doc[known]
            repeats = np.where(first[at] < ids[doc], -1, bits[at])
            for j in range(int(count.max())):
                hit = low[(j < count) & ((repeats >> j) & 1 == 1)] + j
                np.add.at(gone, hit, 1)
                np.add.at(gone, hit + window, -1)
            return known

        if len(runs.low):
            count = runs.high - runs.low - window + 1
            known = mark(runs.doc, runs.low, count, runs.hash)
            low = np.repeat(runs.low[~known] - np.cumsum(count[~known]) + count[~known], count[~known]) + np.arange(count[~known].sum())
            if len(low):
                mark(np.repeat(runs.doc[~known], count[~known]), low, np.ones(len(low), np.int64), _sequence_hashes(runs.words, low, low + window))
        gone = np.cumsum(gone)[:-1] > 0
        n_words, n_removed, kept = [], [], []
        for i, t in enumerate(texts):
            words, lost = t.split(), gone[runs.first_word[i]: runs.first_word[i + 1]]
            n_words.append(len(words))
            n_removed.append(int(lost.sum()))
            kept.append(b" ".join([words[j] for j in np.flatnonzero(~lost)] if n_removed[-1] else words))
        return pa.table({"doc_id": own.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    anchors = dealt.mapInArrow(gather, "shard int, keys binary, places binary")
    marks = anchors.groupBy("shard").applyInArrow(shared, "block int, keys binary, common binary")
    by_block = dealt.groupBy("block")
    sent = by_block.cogroup(marks.groupBy("block")).applyInArrow(
        send, "shard int, block int, keys binary, codes binary, docs binary, sizes binary, runs binary")
    findings = sent.groupBy("shard").applyInArrow(judge, "block int, codes binary, firsts binary, bits binary")
    return by_block.cogroup(findings.groupBy("block")).applyInArrow(drop, "doc_id long, n_words long, n_removed long, kept string")
