"""The functions that apply operators to whole tables, and the corpus pipeline, on small documents made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from encore.llm import queries
from tests.llm.test_operators import lowest_reachable, plain_fingerprint

WORDS = "river stone market window garden letter bridge silver morning travel paper winter".split()
# Clashing names: working columns of the stages.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, _spans string, copies string"


def _texts():
    rng = random.Random(3)
    long = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.randrange(300)}" for _ in range(n))
    texts = [long(rng.randint(60, 200)) for _ in range(40)]
    texts += [texts[0], texts[1] + "\n" + texts[2], f"{long(70)} write to ann.lee@example.org or 10.0.0.7", None, "", " \t", "12 !! 7", long(3000)]
    texts += ["one two three " * 30, f"{long(60)}\nsame line\nsame line\n#$% été 中文", "short text"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en" if i % 2 else "de", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), "k", "z", f"p{i}", "c") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def _by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards(spark, folder, texts):
    rows = _by_id(queries.shard_documents(spark, folder))
    slots = defaultdict(list)
    for i, r in rows.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "rows")
        slots[r.shard].append(r.slot)
    assert set(rows) == set(texts) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_quality(spark, folder, texts):
    rows = _by_id(queries.judge_documents(spark, folder))
    for i, text in texts.items():
        own, r = _words(text), rows[i]
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {k + j for k, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in range(3)}
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert (r.n_words, r.n_repeat_words, r.base_failed) == (len(own), len(repeated), failed)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert not (failed and r.kept)
    assert rows[5].kept and set(rows) == set(texts)


def test_mix(spark, folder, texts):
    rows = _by_id(queries.mix_sources(spark, folder))
    taken, again = defaultdict(int), _by_id(queries.mix_sources(spark, folder))
    for i, r in rows.items():
        assert r["size"] == len(_words(texts[i])) and 0 <= r.taken <= 2 * r["size"] and r.taken == again[i].taken
        taken[r.source] += r.taken
    sizes = {r.source: r.source_size for r in rows.values()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, goals, left = dict(zip(order, [3, 1, 2, 3])), {}, 1.5 * sum(sizes.values())
    while len(goals) < len(order):
        open_ = [s for s in order if s not in goals]
        part = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if part[s] > 2 * sizes[s]]
        goals |= {s: 2 * sizes[s] for s in full} if full else part
        left -= sum(2 * sizes[s] for s in full)
    for r in rows.values():
        assert r.target == pytest.approx(goals[r.source])
    assert all(abs(taken[s] - goals[s]) <= 200 for s in order)


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = defaultdict(list)
    for r in queries.pack_documents(spark, folder).orderBy("start").collect():
        pieces[r.doc_id].append(r)
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in pieces[i]:
            own = b"".join(x.to_bytes(4, "little") for x in ids[at: at + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens, r.offset) == (at, zlib.crc32(own), len(ids), 0)
            assert r.length <= 4096 and r.length & (r.length - 1) == 0
            at += r.length
        assert at == len(ids)


def test_near_duplicates(spark, folder, texts):
    points = {i: plain_fingerprint(t) for i, t in texts.items()}
    low = lowest_reachable(len(texts), [(a, b) for a in points for b in points if a < b and (points[a] ^ points[b]).bit_count() <= 2])
    rows = _by_id(queries.group_documents(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", low[i]) for i, p in points.items()}


def test_repeated_passages(spark, folder, texts):
    rows, seen = _by_id(queries.remove_repeated_passages(spark, folder)), set()
    for i, text in texts.items():
        own = _words(text)
        windows = [tuple(own[k: k + 13]) for k in range(len(own) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert tuple(rows[i])[1:4] == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_personal_data(spark, folder, texts):
    rows = _by_id(queries.find_personal_data(spark, folder))
    mail, address = texts[42].index("ann.lee"), texts[42].index("10.0.0.7")
    told = f"email:{mail}:{mail + 19},ip:{address}:{address + 8}"
    assert (rows[42].n_email, rows[42].n_ip, rows[42].n_card, rows[42].n_phone) == (1, 1, 0, 0)
    assert rows[42].base_sha256 == hashlib.sha256(told.encode()).hexdigest() and set(told.split(",")) <= set(rows[42].spans.split(","))
    assert rows[43].base_sha256 == hashlib.sha256(b"").hexdigest() and set(rows) == set(texts)


def test_languages(spark, folder, texts):
    rows = _by_id(queries.identify_languages(spark, folder))
    for i, text in texts.items():
        assert rows[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= rows[i].score <= 1


def test_every_pipeline_stage_takes_effect_and_keeps_the_columns(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {i: (r.kept, r["size"], r._spans, r.copies) for i, r in _by_id(docs).items()}
    results = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        results.append(docs.collect())
        assert all((r.kept, r["size"], r._spans, r.copies) == before[r.doc_id] for r in results[-1])
    sound, single, masked, mixed = results
    assert {r.doc_id for r in sound} == {i for i, r in _by_id(queries.judge_documents(spark, folder)).items() if r.kept}
    assert {r.doc_id for r in sound} - {r.doc_id for r in single} == {40}  # the copy of document 0
    clean = {r.doc_id: r for r in masked}
    assert set(clean) == {r.doc_id for r in single}
    assert "ann.lee" not in clean[42].text and "10.0.0.7" not in clean[42].text and clean[42].n_chars == len(clean[42].text)
    assert clean[5].text == texts[5]
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2
    tokens = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert tokens.where("start = 0").count() == len(mixed)


def test_the_pipeline_takes_an_empty_table_and_rows_without_values(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    sound = " ".join(f"word{i}" for i in range(80))
    odd = spark.createDataFrame([(None,) * 9, (1, None, None, None, None, "", "", "", ""), *[(None, sound, None, None, None, "", "", "", "")] * 2], SCHEMA)
    for name, docs, rows in (("nothing", nothing, 0), ("odd", odd, 2)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}")
        assert packed.where("start = 0").select(F.count("*")).first()[0] >= rows
