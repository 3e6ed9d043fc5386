"""Every operator against a plain version of itself, on small rows made up for the tests."""

import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.llm import embeddings, language, mixing, packing, pages, pii, quality, sharding, simhash, substrings, tagger
from encore.llm.automaton import SuffixAutomaton
from encore.llm.common import words
from encore.llm.components import connected

DOCS = "doc_id long, text string, source string, shard int, rate string"  # the last two clash with working names
VOCABULARY = [f"w{i}" for i in range(400)]


def documents(seed=1, n=120):
    """Random texts with shared passages, copies, NULLs, blanks and a long text."""
    rng = random.Random(seed)
    passage = " ".join(rng.choices(VOCABULARY, k=40))
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(VOCABULARY, k=rng.randint(1, 120)))
        if i % 5 == 0:
            text = f"{text}\n{passage[rng.randint(0, 40):]} {text[:50]}"
        if i % 7 == 0 and rows:
            text = rows[rng.randrange(len(rows))][1] or ""
        rows.append((i, text, None if i % 11 == 0 else f"s{i % 3}", 1, "x"))
    rows += [(n, None, "s0", 1, "x"), (n + 1, "", "s1", 1, "x"), (n + 2, " \t\n", None, 1, "x"), (n + 3, " ".join(rng.choices(VOCABULARY, k=5000)), "s2", 1, "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_words_are_split_on_the_six_separators_only(spark):
    df = spark.createDataFrame([("a\tb\x0b c\x0cd\re\n\nf\x1cg h",), (None,)], "t string").select(words(F.col("t")).alias("w"))
    assert [r.w for r in df.collect()] == [["a", "b", "c", "d", "e", "f\x1cg h"], []]


# Sharding

def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs, nothing):
    placed = sharding.assign(docs, "doc_id", 7, headroom=0).select("doc_id", "shard", "slot").collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(placed) == docs.count()
    assert sharding.assign(nothing, "doc_id", 7).count() == 0


def test_a_new_shard_moves_few_keys_when_there_is_headroom(spark):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = (dict(map(tuple, sharding.assign(keys, "doc_id", n, headroom=0.25).select("doc_id", "shard").collect())) for n in (8, 9))
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)
    assert max(np.bincount(list(before.values()))) <= 4000 / 8 * 1.25 + 2


def test_full_shards_pass_their_keys_clockwise():
    placed = sharding.place([5, 0, 1], [0, 1, 2], [2, 2, 2])
    assert sorted(placed) == [(0, 0, 2, 0, 0), (0, 2, 4, 1, 0), (0, 4, 5, 2, 1), (2, 0, 1, 2, 0)]


# Quality rules

def test_measures_match_a_plain_count(docs, nothing):
    for r in quality.measure(docs).collect():
        text, own = r.text or "", (r.text or "").encode().split()
        windows = [tuple(own[i: i + 3]) for i in range(len(own) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(own) < 1000 else None
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.word_chars) == (len(own), sum(len(w.decode()) for w in own))
        assert covered is None or r.n_repeat_words == len(covered)
        assert r.n_dup_lines == len(lines) - len(set(lines))
    assert quality.judge(quality.measure(nothing)).count() == 0


def test_a_failed_rule_counts_by_host_and_clean_documents_stay(spark):
    clean, junk = " ".join(f"word{i}" for i in range(80)), " ".join(f"word{i} |" for i in range(80))
    rows = [(i, clean, "good") for i in range(900)] + [(1000, junk, "good")] + [(2000 + i, junk if i % 2 else clean, "bad") for i in range(200)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()
    kept = {r.doc_id: r.kept for r in judged}
    assert kept[1000] and not kept[2001]  # one slip is forgiven on a host that is otherwise clean
    assert all(kept[r[0]] for r in rows if r[1] == clean)


def test_hosts_decide_on_borderline_documents_only(spark):
    text = lambda symbols: " ".join(f"word{i}" for i in range(100)) + " |" * symbols
    rows = [(i, text(0), "good") for i in range(900)] + [(1000 + i, text(60 if i % 2 else 0), "bad") for i in range(400)]
    rows += [(5000 + i, text(60), "good") for i in range(30)]  # so that single slips are not forgiven there
    rows += [(2000, text(9), "bad"), (2001, text(9), "good"), (2002, text(13), "good"), (2003, text(40), "good"), (2004, text(1), "bad")]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, source string"))).where("doc_id BETWEEN 2000 AND 2004")
    assert {r.doc_id: r.kept for r in judged.collect()} == {2000: False, 2001: True, 2002: True, 2003: False, 2004: True}


def test_host_rates_are_pulled_to_the_corpus_without_one_task_for_all_hosts(spark):
    n, bad = np.array([400, 100, 10, 50]), np.array([20, 50, 0, 5])
    rows = [(f"h{i}", bool(k < bad[i])) for i in range(4) for k in range(n[i])]
    rates = quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed")
    mean = bad.sum() / n.sum()
    spread, chance = (n * (bad / n - mean) ** 2).sum() / n.sum(), mean * (1 - mean)
    strength = max(chance / (spread - chance * 4 / n.sum()) - 1, 1)
    assert [r.rate for r in rates.orderBy("host").collect()] == pytest.approx(list((bad + mean * strength) / (n + strength)))
    assert "Window" not in rates._jdf.queryExecution().toString()


# Mixing

def test_mix_meets_its_targets(spark, nothing):
    rng = random.Random(4)
    rows = [(i, None if i % 10 == 9 else f"s{i % 4}", rng.randint(1, 900)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    mixed = mixing.mix(docs, F.col("size")).collect()
    names = sorted({r[1] for r in rows if r[1]}) + [None]
    sizes = {n: sum(r[2] for r in rows if r[1] == n) for n in names}
    weights, open_names, target = {n: (3, 1, 2)[i % 3] for i, n in enumerate(names)}, set(names), {}
    left = 1.5 * sum(sizes.values())
    while over := {n for n in open_names if left * weights[n] / sum(weights[m] for m in open_names) > 2 * sizes[n]}:
        target |= {n: 2 * sizes[n] for n in over}
        left, open_names = left - sum(2 * sizes[n] for n in over), open_names - over
    target |= {n: left * weights[n] / sum(weights[m] for m in open_names) for n in open_names}
    for n in names:
        own = [r for r in mixed if r.source == n]
        assert own[0].target == pytest.approx(target[n]) and own[0].source_size == sizes[n]
        assert sum(r.size * r.copies for r in own) == pytest.approx(target[n], abs=50)
        assert all(0 <= r.copies <= 2 for r in own)
    again = {r.doc_id: r.copies for r in mixing.mix(docs.repartition(5), F.col("size")).collect()}
    assert again == {r.doc_id: r.copies for r in mixed}
    assert mixing.repeat(mixing.mix(docs, F.col("size"))).count() == sum(r.copies for r in mixed)
    assert mixing.mix(nothing, F.length("text")).count() == 0


def test_a_source_is_mixed_alike_whatever_the_others_hold(spark):
    rng = random.Random(6)
    own = [(i, "a", rng.randint(1, 900), i % 7) for i in range(2500)]
    others = [[(10_000 + i, "b", size, 0) for i in range(n)] for n, size in ((2500, 36), (100, 900))]  # equal sums, so equal targets
    taken = []
    for rest in others:
        mixed = mixing.mix(spark.createDataFrame(own + rest, "doc_id long, source string, size int, whole int"), F.col("size"), share=0.7)
        taken.append({r.doc_id: r.copies for r in mixed.where("source = 'a'").collect()})
    assert taken[0] == taken[1] and set(taken[0].values()) == {0, 1}


# Packing

def test_pieces_join_up_to_the_tokens_of_each_document(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, end_id=2, longest=256).collect()
    by_doc = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.length & (p.length - 1) == 0 and p.length <= 256 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id] = by_doc.get(p.doc_id, b"") + p.ids
    for r in docs.collect():
        assert np.frombuffer(by_doc[r.doc_id], "<u4").tolist() == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack(nothing, path, end_id=2).count() == 0


def test_words_are_encoded_as_the_whole_text_is():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = packing.WordTokenizer(path)
    for text in ("It's O'Neil's <|endoftext|>x b", "İstanbul ΣΑΣ 34.5%", " ́a é", "a\x1cb \x85 x z", "don't!!'s"):
        assert np.frombuffer(own.ids(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


# SimHash

def plain_fingerprint(text, n=3):
    own = (text or "").encode().lower().split()
    shingles = [b" ".join(own[i: i + n]) for i in range(max(1, len(own) - n + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count(docs):
    for r in docs.where("doc_id < 40 or doc_id > 118").select("text", simhash.fingerprints(F.col("text"), 3).alias("f")).collect():
        assert r.f % (1 << 64) == plain_fingerprint(r.text)


def lowest_reachable(n, pairs):
    low = list(range(n))
    while any(low[a] != low[b] for a, b in pairs):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_fingerprint_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PER_SHARD", 150)
    monkeypatch.setattr(simhash, "OUTRIGHT", 40)
    rng = random.Random(2)
    points = [rng.getrandbits(64) for _ in range(700)]
    for _ in range(500):  # chains and groups around earlier points
        points.append(rng.choice(points[600:]) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    pairs = [(a, b) for a in range(len(points)) for b in range(a) if (points[a] ^ points[b]).bit_count() <= 2]
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(points)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.group(df).collect()}
    assert [got[i] for i in range(len(points))] == lowest_reachable(len(points), pairs)
    assert simhash.group(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 201), (201, 200), (None, 3)]
    got = dict(map(tuple, connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


# Embeddings

def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PER_CELL", 40)
    monkeypatch.setattr(embeddings, "PER_BLOCK", 30)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    v = np.concatenate([base, base[rng.integers(0, 60, 240)] + rng.normal(scale=0.3, size=(240, 8))])
    label = rng.integers(0, 2, len(v))
    rows = [(i, x.tolist(), int(k)) for i, (x, k) in enumerate(zip(v, label))]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, rows[0][1], None), (904, [1.0, None], 0), (905, [], 0), (906, [1.0], 0)]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(v), dtype=bool)
    got = {r.vec_id: r for r in embeddings.link(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), 0.93).collect()}
    assert [got[i].n_links for i in range(len(v))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(v))] == lowest_reachable(len(v), list(zip(*np.nonzero(linked))))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, *_ in odd)


def test_no_task_compares_more_than_two_blocks_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PER_CELL", 100)
    monkeypatch.setattr(embeddings, "PER_BLOCK", 50)
    near = np.random.default_rng(4).normal(scale=0.01, size=(600, 8)) + 1
    points = spark.createDataFrame([(i, x.tolist(), 1, "8:a") for i, x in enumerate(near)], "row long, v array<double>, copies long, label string")
    tasks = embeddings.paired_blocks(points, 0.93).groupBy("label", "low", "high").count()
    assert tasks.agg(F.max("count")).first()[0] < 3 * 50


def test_equal_vectors_are_compared_once(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(embeddings, "paired_blocks", lambda points, c, f=embeddings.paired_blocks: compared.append(points.count()) or f(points, c))
    rows = [(i, [1.0, 2.0], "a") for i in range(500)] + [(500, [1.0, 2.1], "a"), (501, [-1.0, 2.0], "a"), (502, [1.0, 2.0], "b")]
    got = {r.vec_id: r[1:] for r in embeddings.link(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"), 0.93).collect()}
    assert compared == [4]
    assert got == {i: (500, 0, i == 0) for i in range(501)} | {501: (0, 501, True), 502: (0, 502, True)}


# Languages

def test_language_is_right_on_texts_kept_out_of_training(spark):
    stems = {"aa": ("the", "and", "ing", "wh"), "bb": ("que", "eau", "ment", "é"), "cc": ("sch", "ung", "keit", "ü")}
    rng = random.Random(5)
    text = lambda k: " ".join("".join(rng.choices(stems[k], k=3)) for _ in range(20))
    labels = [rng.choice("abc") * 2 for _ in range(240)]
    model = language.train([text(k) for k in labels], labels)
    rows = [(k, text(k)) for k in stems for _ in range(30)] + [("und", None), ("und", ""), ("und", "123 ...")]
    found = spark.createDataFrame(rows, "want string, text string").select("want", language.identify(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.want and 0 <= r.f.score <= 1 for r in found)
    assert all(r.f.rejected for r in found if r.want == "und")


# Personal data

def test_patterns_match_plain_regular_expressions():
    rng = random.Random(6)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(rng.choice(("a", "b@", ".", "1", "22", "+", "-", " ", "@", "x.c", "4111111111111111")) for _ in range(rng.randint(1, 25)))
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if k == "email" or pii._valid(k, m[0])]
        assert pii.pattern_spans(text) == want, text


def test_long_texts_of_numbers_take_time_in_proportion():
    spans, length = pii.Ranges([(5, 9), (7, 12), (20, 22)]), 30
    inside = {*range(5, 12), 20, 21}
    assert all(spans.touch(a, b) == bool(inside & set(range(a, b))) for a in range(length) for b in range(a + 1, length))
    many = pii.Ranges([(10 * i, 10 * i + 9) for i in range(200_000)])
    began = time.process_time()
    assert not any(many.touch(10 * i + 9, 10 * i + 10) for i in range(200_000))
    assert time.process_time() - began < 5  # comparing all with all would take hours


def test_tagger_gradient_and_decoding():
    rng = np.random.default_rng(0)
    p = {k: v.astype(np.float64) for k, v in tagger.create(5, 3, dims=3, hidden=4).items()}
    chars, tags = rng.integers(0, 5, (4, 6)), rng.integers(0, 3, (4, 6))
    _, gradient = tagger.loss_and_gradient(p, chars, tags)
    for name in p:
        at = tuple(rng.integers(0, n) for n in p[name].shape)
        up, down = ({**p, name: p[name].copy()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        slope = (tagger.loss_and_gradient(up, chars, tags)[0] - tagger.loss_and_gradient(down, chars, tags)[0]) / 2e-2
        assert slope == pytest.approx(gradient[name][at], abs=2e-3)


def test_tagger_finds_made_up_numbers_that_no_pattern_covers(spark):
    texts = ["call (974) 555-3436 today", None, "", "in 2021 we sold 1,200 units", "mail someone@example.com or +1 (017) 555-7713"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").withColumn("s", pii.spans(F.col("text")))
    got = {r.i: r for r in rows.withColumn("m", pii.masked(F.col("text"), F.col("s"))).collect()}
    assert got[0].m == "call <phone> today" and not got[0].s[0].base
    assert [got[i].m for i in (1, 2, 3)] == texts[1:4] and got[4].m == "mail <email> or <phone>"
    held_out = list(pii.labelled_examples(300, seed=77))
    found = pii.tagged_spans([t for t, _ in held_out], pii.trained())
    hits = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, held_out))
    assert hits > 0.95 * sum(len(b) for _, b in held_out) and hits > 0.95 * sum(map(len, found))


# Pages

def test_main_text_leaves_out_everything_around_the_article(spark):
    page = ('<html><head><title>t</title></head><body><header>Site</header><nav><ul>{}</ul></nav><div class="cookie-notice">We use cookies</div>'
            '<article><h1>A &amp; B</h1><script>x("</p>")</script><p>One\n <b>two</b>&nbsp;three<p>{}</article><section id="comments"><p>me too</p></section><footer>f')
    rows = [(i, f"http://h{i % 2}/a", page.format("<li>m</li>" * (i + 1), f"text {i}")) for i in range(6)] + [(7, None, None), (8, "x", ""), (9, "http://h0/b", "<p>bare &lt;p&gt;")]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"A & B\nOne two three\ntext {i}" for i in range(6)} | {7: "", 8: "", 9: "bare <p>"}


@pytest.mark.parametrize("opening", [
    '<main class="has-sidebar">', '<div id="content" class="with-sidebar">', '<article class="post category-search">', '<article class="widget">',
    '<div class="has-sidebar"><article>', '<article><div class="entry-header">', '<article><div class="header">', '<div class="content-with-sidebar">'])
def test_an_article_is_no_side_matter_for_a_word_in_its_names(opening):
    page = f'<body><div class="site-footer">f</div><div class="main-nav">n</div>{opening}<h1>Title</h1><div class="comment-list">c</div><div class="ad-300x250">a</div>'
    assert pages.main_text(page, pages.main_container(pages.stream(page))) == "Title"


@pytest.mark.parametrize("hidden", [
    '<svg class="i"/>', '<svg class="i"/><svg><text>x</text></svg>', "<svg>", "<button>", '<object data="x">', "<button>x</button>", "<svg><svg>x</svg>x</svg>"])
def test_icons_and_buttons_hide_their_own_content_only(hidden):
    for after in ("", "<svg>x</svg><button>x</button><object>x</object>"):
        page = f"<article><p>One {hidden}two</p><p>three</p>{after}<p>four</p></article>"
        assert pages.main_text(page, None) == "One two\nthree\nfour"


def test_pages_without_a_marked_article_keep_all_that_differs(spark):
    page = "<body><div>Our site</div><div><h2>Title {0}</h2><p>text {0}</p><p>more {0}</p></div><blockquote>quote {0}</blockquote></body>"
    rows = [(i, "http://plain/a", page.format(i)) for i in range(5)] + [(5, "http://plain/a", page.format(0))]
    rows += [(6 + i, "http://copies/a", page.format("x")) for i in range(4)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Title {0}\ntext {0}\nmore {0}\nquote {0}"
    assert got == {i: text.format(i % 5) for i in range(6)} | {6 + i: "Our site\n" + text.format("x") for i in range(4)}


def test_wrappers_fold_repeats_and_mark_optional_parts():
    assert pages.folded(["a", "b", "b", "b", "c", "d", "c", "d"]) == ["a", "(b)+", "(c d)+"]
    assert pages.align(["a", "(b)+", "c"], ["a", "b", "x", "c"]) == ["a", "(b)+", "(x)?", "c"]


# Repeated passages

def without_repeats(rows, window):
    first, out = {}, {}
    texts = sorted((i, (t or "").encode().split()) for i, t in rows)
    for i, own in texts:
        for j in range(len(own) - window + 1):
            first.setdefault(tuple(own[j: j + window]), i)
    for i, own in texts:
        gone = {j + k for j in range(len(own) - window + 1) if first[tuple(own[j: j + window])] < i for k in range(window)}
        out[i] = len(own), len(gone), b" ".join(w for j, w in enumerate(own) if j not in gone).decode()
    return out


@pytest.mark.parametrize("block_bytes, common", [(4_000_000, 40), (3_000, 40), (3_000, 2)])
def test_repeats_match_a_plain_search(docs, nothing, monkeypatch, block_bytes, common):
    monkeypatch.setattr(substrings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(substrings, "COMMON", common)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(docs).collect()}
    assert got == without_repeats([(r.doc_id, r.text) for r in docs.collect()], 13)
    assert substrings.remove_repeats(nothing).count() == 0


def test_automaton_knows_the_longest_match_at_each_word():
    rng = random.Random(8)
    added = [[rng.choice("abc").encode() for _ in range(rng.randint(1, 15))] for _ in range(12)]
    automaton = SuffixAutomaton()
    for sequence in added:
        automaton.add(sequence)
    runs = {tuple(s[i:j]) for s in added for i in range(len(s)) for j in range(i + 1, len(s) + 1)}
    text = [rng.choice("abc").encode() for _ in range(200)]
    assert automaton.matches(text) == [max((n for n in range(1, i + 2) if tuple(text[i + 1 - n: i + 1]) in runs), default=0) for i in range(200)]
