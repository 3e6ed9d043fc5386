"""Shared openings, repeated strings and ranked search against plain versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import search, strings, trie
from encore.llm.suffix_array import suffix_order


def plain_trie(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members, leaves, saved, children = defaultdict(list), Counter(), Counter(), Counter()
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            up = node[:-1]
            children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[node], saved[up] + saved[node]
    told = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(told(node).encode()).hexdigest()) for node, own in members.items()}


# Chat turns made up for the test.
TURNS = "conv_id long, turn long, role string, text string, place string, depth int"


def chats(seed, n=60, longest=9):
    rng = random.Random(seed)
    own = {}
    for c in range(n):
        start = list(own[rng.randrange(c)])[: rng.randint(0, longest)] if c and rng.random() < 0.7 else []
        own[c] = start + [(rng.choice(["user", ""]), rng.choice(["yes", "no é", "", "why"])) for _ in range(rng.randint(0, longest - len(start)))]
    own[n] = [("user", "again")] * 40  # one long conversation of equal turns
    own[n + 1] = own[n][:25]
    return own


@pytest.mark.parametrize("small", [False, True])
def test_trie_matches_a_plain_one(spark, monkeypatch, small):
    if small:  # several spans of turns, bands, tasks and texts of ids
        for name, value in (("SPAN", 3), ("TASK_CHAINS", 4), ("BAND_BITS", 1), ("ID_CHARS", 5)):
            monkeypatch.setattr(trie, name, value)
    own = chats(3)
    rows = [(c, turn if turn else None, role or None, text or None, "x", 7) for c, turns in own.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = trie.numbered(spark.createDataFrame(rows, TURNS).repartition(4), "conv_id", [F.col("turn").asc_nulls_first()])
    ids = spark.createDataFrame([(c,) for c in own], "conv_id long")  # some have no turns
    assert set(map(tuple, trie.build(turns, ids).collect())) == plain_trie(own)


def test_trie_of_nothing(spark):
    turns = trie.numbered(spark.createDataFrame([], TURNS), "conv_id", [F.col("turn")])
    assert trie.build(turns, spark.createDataFrame([], "conv_id long")).count() == 0


def test_places_of_a_long_conversation_over_many_tasks(spark):
    turns = spark.range(5000).select(F.lit(1).alias("c"), F.col("id").alias("turn")).repartition(5)
    placed = trie.numbered(turns, "c", [F.col("turn")])
    assert placed.where("place <> turn + 1").count() == 0 and placed.count() == 5000


@pytest.mark.parametrize("shape", ["random", "path", "star"])
def test_centroid_roll_up_matches_adding_from_below(shape):
    rng = np.random.default_rng(5)
    n = 400
    parent = np.array([-1, *({"random": rng.integers(0, i), "path": i - 1, "star": 0}[shape] for i in range(1, n))])
    parent[n // 2] = -1  # two components
    ends, values = rng.integers(0, 2, n), rng.integers(-9, 9, (n, 2))
    mass, want = ends.copy(), values.copy()
    for i in reversed(range(n)):
        if parent[i] >= 0:
            mass[parent[i]] += mass[i]
            want[parent[i]] += want[i]
    assert np.array_equal(trie.roll_up(parent, mass, values), want)


def test_suffix_order_matches_sorting():
    rng = random.Random(2)
    for _ in range(400):
        text = [rng.randint(1, rng.choice([1, 2, 30])) for _ in range(rng.randint(0, 50))]
        assert suffix_order(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(rows, window):
    """(doc_id, bytes, removed, spans, kept) after taking out what starts earlier."""
    seen, out = {}, []
    for doc, text in sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: (r[0] is None, r[0] or 0)):
        gone = bytearray(len(text))
        for at in range(len(text) - window + 1):
            if seen.setdefault(text[at: at + window], (doc, at)) != (doc, at):
                gone[at: at + window] = b"\1" * window
        out.append((doc, len(text), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes, in_block, common, window", [(4_000_000, 16, 1000, 100), (3000, 1, 2, 100), (2000, 16, 3, 20)])
def test_repeated_strings_match_a_plain_search(spark, monkeypatch, block_bytes, in_block, common, window):
    for name, value in (("BLOCK_BYTES", block_bytes), ("COMMON_IN_BLOCK", in_block), ("COMMON", common)):
        monkeypatch.setattr(strings, name, value)
    rng = random.Random(7)
    words = ["ein", "große", "the", "of", "passage", "l'été"]
    passage = " ".join(rng.choices(words, k=80))
    rows = [(None, passage), (500, None), (501, ""), (502, "ab" * 300), (503, "é" * 400), (504, passage[:window]), (505, passage), (506, passage)]
    for i in range(60):
        own, low = " ".join(rng.choices(words, k=rng.randint(1, 60))), rng.randint(0, 60)
        rows.append((i, own + passage[low: low + rng.randint(0, 400)] + own if i % 3 else own))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, block int, kept string").repartition(3)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in strings.remove_repeats(docs, window).collect()), key=str)
    assert got == without_repeats(rows, window)
    assert strings.remove_repeats(docs.limit(0), window).count() == 0


def plain_ranking(docs, items, k):
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall("[0-9A-Za-z\x80-\U0010ffff]+", (text or "").translate(fold))
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total, held = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in set(items):
        found = []
        for i, own in counts:
            norm = 50 + 50 * sum(own.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * norm))
                        for t in set(terms(text)) if own[t])
            found += [(-score, i is None, i)] if score else []
        out |= {(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(found)[:k])}
    return out


@pytest.mark.parametrize("segment, queries, width", [(8192, 20_000, 128), (50, 4, 3)])
def test_search_matches_scoring_every_document(spark, monkeypatch, segment, queries, width):
    for name, value in (("SEGMENT_DOCS", segment), ("QUERIES", queries), ("WIDTH", width)):
        monkeypatch.setattr(search, name, value)
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("Été", "w", "9x", "ÀB") for b in range(30)]
    some = lambda n: " -_\t".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, some(rng.randint(0, 40))) for i in range(400)] + [(1000 + i, "w1 w2 w2") for i in range(20)]
    docs += [(2000, None), (2001, ""), (2002, ".,!"), (2003, some(9000)), (None, "w1 w2 w2")]
    items = [(i, some(12)) for i in range(12)] + [(50, "w1, W2"), (50, "w1, W2"), (51, None), (52, "unheard-of"), (None, "9x3")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    assert set(map(tuple, search.search(table, asked, k=10).collect())) == plain_ranking(docs, items, 10)
    assert search.search(table.limit(0), asked).count() == search.search(table, asked.limit(0)).count() == 0
