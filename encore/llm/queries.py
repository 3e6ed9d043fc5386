"""The operators applied to whole tables of a data folder.

Every function takes (spark, folder) and returns one row per document, vector, page
or piece, with the digests that make results easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import embeddings, language, mixing, packing, pages, pii, quality, search, sharding, simhash, strings, substrings, trie
from encore.llm.common import read, staged, words


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on shards 0 to 15, with row counts at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign(docs, "doc_id", n_shards=16, headroom=0, tie=["text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures of every document and whether the rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    measured = staged(quality.measure(docs).drop("text"), "quality-measures")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_failed", "host_rate")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", F.size(words(F.col("text"))).alias("size"))
    mixed = mixing.mix(staged(docs, "document-sizes"), F.col("size"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def identify_languages(spark: SparkSession, folder: str, sample: int = 2000) -> DataFrame:
    """The language of every document, learned from at most ``sample`` labelled ones outside the held-out third.

    The sample is the labelled documents with the lowest hashes of their ids. A count tells
    below which hash twice as many are to be expected, so tasks send the driver no others.
    """
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labelled = docs.where(~held_out & F.col("lang").isNotNull()).withColumn("order", F.xxhash64("doc_id"))
    share = min(1.0, 2 * sample / max(1, labelled.count()))
    low = labelled.where((F.col("order") <= int((share - 0.5) * (2**64 - 2**12))) & F.col("text").isNotNull())
    rows = low.select("text", "lang", "order").orderBy("order").limit(sample).collect()
    model = language.train([r["text"] for r in rows], [r["lang"] for r in rows])
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of up to 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(read(spark, folder, "documents").select("doc_id", "text"), path, end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more: links, component and representative."""
    return embeddings.link(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"), least_cosine=0.93)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of 3-word shingles are at most 2 bits apart, directly or through others."""
    docs = read(spark, folder, "documents").select("doc_id", simhash.fingerprints(F.col("text"), 3).alias("point"))
    grouped = simhash.group(staged(docs, "document-fingerprints"), "point", max_bits=2)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word passages that an earlier one has."""
    cleaned = substrings.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), window=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in every document."""
    found = read(spark, folder, "documents").select("doc_id", pii.spans(F.col("text")).alias("found"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in pii.KINDS],
                        F.sha2(told(base), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))


def map_shared_openings(spark: SparkSession, folder: str, group: int = 100, most: int = 5) -> DataFrame:
    """The trie of all conversations after each got an opening in common with others of its group.

    Conversation c takes its first h turns, h being 0 to ``most`` by a hash of c, from the first
    conversation of its ``group`` ids, and keeps its own turns after those. Turns with a NULL
    number come first; equal numbers are ordered by role and text. Rows without a conv_id
    belong to no conversation.
    """
    turns = read(spark, folder, "conversations").where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = staged(trie.numbered(turns, "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]).drop("turn"), "turns")
    shared = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    source = F.col("conv_id") - F.col("conv_id") % group
    conversations = staged(placed.select("conv_id").distinct(), "conversations")
    first = placed.where(F.col("place") <= most)
    opening = conversations.withColumns({"shared": shared, "source": source}).join(
        first.withColumnRenamed("conv_id", "source"), "source").where("place <= shared")
    lengths = first.where(F.col("conv_id") % group == 0).groupBy(F.col("conv_id").alias("source")).agg(F.max("place").alias("available"))
    rest = placed.withColumns({"shared": shared, "source": source}).where("place > shared").join(lengths, "source", "left")
    moved = F.col("place") - F.col("shared") + F.least("shared", F.coalesce("available", F.lit(0)))
    rebuilt = opening.select("conv_id", "place", "role", "text").unionByName(rest.select("conv_id", moved.alias("place"), "role", "text"))
    return trie.build(rebuilt, conversations)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier in the corpus."""
    cleaned = strings.remove_repeats(read(spark, folder, "documents").select("doc_id", "text"), window=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
