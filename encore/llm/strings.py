"""Removing byte strings that occur earlier in the corpus, with suffix arrays by difference cover.

A byte goes if it lies in a string of ``window`` bytes that also starts earlier: in a document
with a smaller id, or further ahead in the same one. Sorting every suffix of a corpus in one
order would shuffle many times its size, and only suffixes with a long common prefix matter.
So suffixes are dealt by content: the lowest-hashed byte group in a window, its anchor, is the
same wherever the window occurs. Consecutive windows with one anchor form a run.

1. Blocks of documents tell the anchors and hashes of their distinct runs. Anchors in one run
   of the corpus only are dropped, and equal runs are reduced to the earliest of them.
2. Where different runs share an anchor, the earliest of each is sent to the shard of that
   anchor, once for the whole corpus. Shards sort the suffixes of their runs by difference
   cover and compare the prefixes of neighbours: equal ones are one string, and all but its
   earliest occurrence go.
3. The findings return to the blocks, which cut the bytes out.

An anchor that very many different runs share, such as the words of a licence, would make a
large shard. Its windows are dealt one by one, by hashes of all their bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.suffix_array import LONGEST, suffix_order

#: Bytes in a block of documents and handled at once, and different runs that an anchor may have in a block and in all.
BLOCK_BYTES, PIECE_BYTES, COMMON_IN_BLOCK, COMMON = 4_000_000, 1_000_000, 16, 1000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NEVER_FIRST = (1 << 63) - 1


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one number; the last 7 positions have none."""
    out = np.empty(max(len(data) - 7, 0), np.uint64)
    for shift in range(min(8, len(out))):
        own = out[shift::8]
        own[:] = data[shift: shift + 8 * len(own)].view("<u8")
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Runs:
    """The runs of some texts: text, start in it, number of windows, anchor and hash."""

    def __init__(self, texts: list[bytes], window: int):
        self.window, self.group = window, 8 * max(1, -(-(window - 63) // 8))  # at most 64 windows share an anchor
        parts, held, size = [], [], 0
        for i, text in enumerate(texts):
            for low in range(0, max(len(text) - window + 1, 0), PIECE_BYTES):  # long texts in pieces that share window - 1 bytes
                held.append((i, low, text[low: low + PIECE_BYTES + window - 1]))
                size += len(held[-1][2])
                if size > PIECE_BYTES:
                    parts.append(self._find(held))
                    held, size = [], 0
        if held:
            parts.append(self._find(held))
        kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64)
        self.text, self.start, self.count, self.key, self.code = (
            np.concatenate([np.zeros(0, k), *(p[j] for p in parts)]).astype(k) for j, k in enumerate(kinds))

    def _find(self, pieces: list[tuple[int, int, bytes]]) -> tuple:
        window, group = self.window, self.group
        data = b"".join(p[2] for p in pieces)
        sizes = np.array([len(p[2]) for p in pieces])
        words = _words(np.frombuffer(data, np.uint8))
        n = len(data) - group + 1
        hashes = np.zeros(n, np.uint64)
        for shift in range(0, group, 8):
            hashes = (hashes + words[shift: shift + n]) * _ODD
        hashes = _mixed(hashes)
        # The position in the low bits makes the leftmost of equal groups the lowest.
        places = np.uint64((1 << 22) - 1)
        lowest, span, width = (hashes & ~places) | np.arange(n, dtype=np.uint64), window - group + 1, 1
        while width < span:
            step = min(width, span - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        anchor = (lowest & places).astype(np.int64)
        ends = np.cumsum(sizes)
        whole = np.ones(len(anchor) + 1, bool)
        for end in ends[:-1].tolist():
            whole[max(end - window + 1, 0): end] = False
        whole[-1] = False
        begins = whole[:-1].copy()
        begins[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-2]
        low = np.flatnonzero(begins)
        count = np.add.reduceat(whole[:-1].astype(np.int64), low) if len(low) else low
        piece = np.searchsorted(ends, low, side="right")
        code = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(low.tolist(), (low + count + window - 1).tolist())], np.uint64)
        first = np.array([p[1] for p in pieces]) - ends + sizes
        return np.array([p[0] for p in pieces])[piece], low + first[piece], count, hashes[anchor[low]], code


def _groups(values: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _dealt(values: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, positions) for each of ``n`` shards that has any of ``values``."""
    shard = (values % np.uint64(n)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for low, high in zip(starts := _groups(shard[order]), [*starts[1:], len(order)]):
        yield int(shard[order[low]]), order[low:high]


def _window_codes(text: bytes, start: int, count: int, window: int) -> list[int]:
    return [xxhash.xxh3_64_intdigest(text[i: i + window]) for i in range(start, start + count)]


def repeated(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For each run, as bits, its windows that also start earlier in one of the other runs."""
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    run = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    window_at = np.full(len(data), -1)
    window_at[first[run] + offset] = np.arange(len(run))
    order = suffix_order(data[:-8].astype(np.int64) + 1)
    order = order[window_at[order] >= 0]
    words, same = _words(data), np.ones(len(order) - 1, bool)
    for shift in [*range(0, window - 7, 8), window - 8]:
        prefix = words[order + shift]
        same &= prefix[1:] == prefix[:-1]
    window_of = window_at[order]
    string = np.concatenate([[0], np.cumsum(~same)])
    doc, place = docs[run[window_of]], (starts[run] + offset)[window_of]
    by_string = np.lexsort((place, doc, string))
    firsts = _groups(string[by_string])
    earliest = np.repeat(by_string[firsts], np.diff(np.append(firsts, len(by_string))))
    later = (doc[by_string] != doc[earliest]) | (place[by_string] != place[earliest])
    gone = window_of[by_string[later]]
    bits = np.zeros(len(texts), np.uint64)
    np.bitwise_or.at(bits, run[gone], np.uint64(1) << offset[gone].astype(np.uint64))
    return bits


def _binary(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array([r[i] for r in rows], kinds[kind]) for i, (name, kind) in enumerate(fields)})


#: What an entry about a run says: more of its kind in the block, its anchor is common, its text is wanted.
_SEVERAL, _COMMON, _WANTED = 1, 2, 4
_ENTRIES = "shard int, block int, keys binary, codes binary, docs binary, places binary, flags binary"
_TEXTS = "shard int, block int, keys binary, codes binary, docs binary, places binary, sizes binary, texts binary"
#: Of each code (a run, or a window of a common anchor) the earliest place, and the windows that go even there.
_FOUND = "block int, keys binary, codes binary, docs binary, places binary, flags binary, bits binary"


def remove_repeats(docs: DataFrame, window: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the other bytes joined.

    Texts are read as UTF-8 and never joined with each other; ``kept`` is binary, as a cut can
    fall inside a character. NULL texts are empty. Documents with a NULL id come after all
    others and don't repeat each other at the same place, nor do rows with equal ids. ``window``
    is 8 at least. An empty table gives an empty result. The texts are shuffled once and read
    three times.
    """
    if window < 8:
        raise ValueError("window must be 8 or more")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    n_shards = 2 * n_blocks
    blocks = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"),
                         F.pmod(F.xxhash64(doc_id, text), F.lit(n_blocks)).cast("int").alias("block")).groupBy("block")

    def opened(own: pa.Table) -> tuple[np.ndarray, list[bytes]]:
        ids = own.column("doc_id").to_pylist()
        return np.array([_NEVER_FIRST if i is None else i for i in ids], np.int64), [t or b"" for t in own.column("text").to_pylist()]

    def tell(own: pa.Table) -> pa.Table:
        ids, texts = opened(own)
        runs = Runs(texts, window)
        doc = ids[runs.text]
        order = np.lexsort((runs.start, doc, runs.code, runs.key))
        firsts = _groups(runs.code[order])
        flags = np.where(np.diff(np.append(firsts, len(order))) > 1, _SEVERAL, 0)
        at = order[firsts]
        by_key = _groups(runs.key[at])
        different = np.diff(np.append(by_key, len(at)))
        common = np.repeat(different > COMMON_IN_BLOCK, different)
        flags[common] = _COMMON
        keep = ~common
        keep[by_key] = True
        at, flags = at[keep], flags[keep].astype(np.uint8)
        block = own.column("block")[0].as_py()
        return _table(_ENTRIES, [(shard, block, *map(_binary, (runs.key[at[p]], runs.code[at[p]], doc[at[p]], runs.start[at[p]].astype("<u4"), flags[p])))
                                 for shard, p in _dealt(runs.key[at], n_shards)])

    def settle(group: pa.Table) -> pa.Table:
        key, code, doc, place, flag = (_joined(group, c, k) for c, k in (
            ("keys", "<u8"), ("codes", "<u8"), ("docs", "<i8"), ("places", "<u4"), ("flags", "u1")))
        block = np.repeat(np.array(group.column("block").to_pylist(), np.int64), [len(k) // 8 for k in group.column("keys").to_pylist()])
        order = np.lexsort((place, doc, code, key))
        key, code, doc, place, flag, block = (x[order] for x in (key, code, doc, place, flag, block))
        if not len(key):
            return _table(_FOUND, [])
        by_key, by_code = _groups(key), _groups(code)
        entries = np.diff(np.append(by_key, len(key)))
        spread = lambda x: np.repeat(x, entries)
        is_first = np.zeros(len(key), bool)
        is_first[by_code] = True
        different = np.add.reduceat(is_first.astype(np.int64), by_key)
        common = spread((np.bitwise_or.reduceat(flag, by_key) & _COMMON > 0) | (different > COMMON))
        shared = spread((entries > 1) | (np.bitwise_or.reduceat(flag, by_key) > 0))
        earliest = np.repeat(by_code, np.diff(np.append(by_code, len(key))))
        told = np.where(common, _COMMON, np.where(is_first & spread(different > 1), _WANTED, 0)).astype(np.uint8)
        doc, place = doc[earliest], place[earliest]
        rows = []
        for b, p in _dealt(block[shared].astype(np.uint64), 1 << 31):
            p = np.flatnonzero(shared)[p]
            rows.append((b, *map(_binary, (key[p], code[p], doc[p], place[p], told[p])), bytes(8 * len(p))))
        return _table(_FOUND, rows)

    def common_windows(texts: list[bytes], runs: Runs, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, code) of each window whose anchor is common."""
        at = np.flatnonzero(np.isin(runs.key, keys)) if len(keys) else np.zeros(0, np.int64)
        codes = [c for i in at.tolist() for c in _window_codes(texts[runs.text[i]], int(runs.start[i]), int(runs.count[i]), window)]
        count = runs.count[at]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(runs.text[at], count), np.repeat(runs.start[at], count) + offset, np.array(codes, np.uint64)

    def send(own: pa.Table, told: pa.Table) -> pa.Table:
        if not len(own):
            return _table(_TEXTS, [])
        ids, texts = opened(own)
        key, code, flag = (_joined(told, c, k) for c, k in (("keys", "<u8"), ("codes", "<u8"), ("flags", "u1")))
        if not (flag & (_COMMON | _WANTED)).any():
            return _table(_TEXTS, [])
        runs, block, rows = Runs(texts, window), own.column("block")[0].as_py(), []
        order = np.lexsort((runs.start, ids[runs.text], runs.code))
        at = order[_groups(runs.code[order])]
        at = at[np.isin(runs.code[at], code[flag == _WANTED])]
        for shard, p in _dealt(runs.key[at], n_shards):
            p = at[p]
            parts = [texts[t][s: s + c + window - 1] for t, s, c in zip(runs.text[p].tolist(), runs.start[p].tolist(), runs.count[p].tolist())]
            rows.append((shard, block, *map(_binary, (runs.key[p], runs.code[p], ids[runs.text[p]], runs.start[p].astype("<u4"), runs.count[p].astype("u1"))),
                         zlib.compress(b"".join(parts), 1)))
        text, start, code = common_windows(texts, runs, np.unique(key[flag == _COMMON]))
        order = np.lexsort((start, ids[text], code))
        order = order[_groups(code[order])]
        for shard, p in _dealt(code[order], n_shards):
            p = order[p]
            rows.append((shard, block, b"", *map(_binary, (code[p], ids[text[p]], start[p].astype("<u4"))), b"", b""))
        return _table(_TEXTS, rows)

    def judge(group: pa.Table) -> pa.Table:
        rows = []
        sent = group.filter(pc.greater(pc.binary_length(group.column("keys")), 0))
        if len(sent):
            key, code, doc, place, count = (_joined(sent, c, k) for c, k in (
                ("keys", "<u8"), ("codes", "<u8"), ("docs", "<i8"), ("places", "<u4"), ("sizes", "u1")))
            count, texts, at = count.astype(np.int64), [], 0
            for packed, sizes in zip(sent.column("texts").to_pylist(), sent.column("sizes").to_pylist()):
                data, low = zlib.decompress(packed), 0
                for n in sizes:
                    texts.append(data[low: low + n + window - 1])
                    low += n + window - 1
            block = np.repeat(np.array(sent.column("block").to_pylist(), np.int64), [len(s) for s in sent.column("sizes").to_pylist()])
            bits, order = np.zeros(len(key), np.uint64), np.argsort(key, kind="stable")
            by_key, held, size = _groups(key[order]), [], 0
            for low, high in zip(by_key, [*by_key[1:], len(order)]):
                held += order[low:high].tolist()
                size += int(count[order[low:high]].sum()) + (high - low) * (window - 1)
                if size > LONGEST // 4 or high == len(order):
                    bits[held] = repeated([texts[i] for i in held], doc[held], place[held].astype(np.int64), count[held], window)
                    held, size = [], 0
            some = np.flatnonzero(bits)
            for b, p in _dealt(block[some].astype(np.uint64), 1 << 31):
                p = some[p]
                rows.append((b, *map(_binary, (key[p], code[p], doc[p], place[p], np.full(len(p), _SEVERAL, np.uint8), bits[p]))))
        single = group.filter(pc.equal(pc.binary_length(group.column("keys")), 0))
        if len(single):
            code, doc, place = (_joined(single, c, k) for c, k in (("codes", "<u8"), ("docs", "<i8"), ("places", "<u4")))
            block = np.repeat(np.array(single.column("block").to_pylist(), np.int64), [len(c) // 8 for c in single.column("codes").to_pylist()])
            order = np.lexsort((place, doc, code))
            firsts = _groups(code[order])
            earliest = np.repeat(order[firsts], np.diff(np.append(firsts, len(order))))
            for b, p in _dealt(block[order].astype(np.uint64), 1 << 31):
                rows.append((b, bytes(8 * len(p)), *map(_binary, (code[order[p]], doc[earliest[p]], place[earliest[p]], np.full(len(p), _COMMON, np.uint8))), bytes(8 * len(p))))
        return _table(_FOUND, rows)

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts = opened(own)
        key, code, doc, place, flag, bits = (_joined(found, c, k) for c, k in (
            ("keys", "<u8"), ("codes", "<u8"), ("docs", "<i8"), ("places", "<u4"), ("flags", "u1"), ("bits", "<u8")))
        runs = Runs(texts, window)
        sizes = np.array([len(t) for t in texts], np.int64)
        first = np.cumsum(sizes) - sizes
        edge = np.zeros(int(sizes.sum()) + 1, np.int64)

        def later(chosen: np.ndarray, codes: np.ndarray, text: np.ndarray, start: np.ndarray) -> np.ndarray:
            """Which of ``codes`` start later than the earliest place that the ``chosen`` findings name."""
            at = np.flatnonzero(chosen)
            at = at[np.argsort(code[at], kind="stable")]
            if not len(at) or not len(codes):
                return np.zeros(len(codes), bool)
            at = at[np.minimum(np.searchsorted(code[at], codes), len(at) - 1)]
            return (code[at] == codes) & ((doc[at] < ids[text]) | ((doc[at] == ids[text]) & (place[at] < start)))

        def drop(low: np.ndarray, high: np.ndarray) -> None:
            np.add.at(edge, low, 1)
            np.add.at(edge, high, -1)

        common = np.unique(key[(flag == _COMMON) & (key > 0)])
        told = (flag != _COMMON) & (flag != _SEVERAL)
        gone = later(told, runs.code, runs.text, runs.start)
        low = first[runs.text] + runs.start if len(texts) else runs.start
        drop(low[gone], (low + runs.count + window - 1)[gone])
        partly = dict(zip(code[flag == _SEVERAL].tolist(), bits[flag == _SEVERAL].tolist()))
        if partly:
            at = np.flatnonzero(~gone & np.isin(runs.code, np.array(list(partly), np.uint64)))
            own_bits = np.array([partly[c] for c in runs.code[at].tolist()], np.uint64)
            for j in range(64):
                hit = low[at[own_bits >> np.uint64(j) & np.uint64(1) == 1]] + j
                drop(hit, hit + window)
        text, start, codes = common_windows(texts, runs, common)
        gone = later((flag == _COMMON) & (key == 0), codes, text, start)
        drop((first[text] + start)[gone], (first[text] + start)[gone] + window)

        lost = np.cumsum(edge)[:-1] > 0
        rows = []
        for doc_id, t, low in zip(own.column("doc_id").to_pylist(), texts, first.tolist()):
            mine = lost[low: low + len(t)]
            n = int(mine.sum())
            spans = int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum()) if n else 0
            rows.append((doc_id, len(t), n, spans, np.frombuffer(t, np.uint8)[~mine].tobytes() if n else t))
        return _table("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", rows)

    entries = blocks.applyInArrow(tell, _ENTRIES)
    told = entries.groupBy("shard").applyInArrow(settle, _FOUND)
    sent = blocks.cogroup(told.groupBy("block")).applyInArrow(send, _TEXTS)
    found = told.unionByName(sent.groupBy("shard").applyInArrow(judge, _FOUND))
    return blocks.cogroup(found.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
