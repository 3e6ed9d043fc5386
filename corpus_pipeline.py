"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns documents with the
same columns; the last one returns packed token sequences. Documents have the columns doc_id,
text, source and n_chars. Others pass through unchanged, whatever their names. NULL and empty
texts fail the quality rules, and an empty table gives an empty result. ``run`` stores what each stage
returns in the session's shared folder, so a lost executor never sends the work back to
an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import mixing, packing, pii, quality, simhash
from encore.llm.common import read, staged, words


def _plain(docs: DataFrame) -> DataFrame:
    """The documents with numbered names for columns that no stage reads, so that they clash with no working column."""
    return docs.toDF(*[c if c in ("doc_id", "text", "source", "n_chars") else f"passed_{i}" for i, c in enumerate(docs.columns)])


def keep_sound(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    own = _plain(docs)
    judged = quality.judge(staged(quality.measure(own), "quality-measures"))
    return judged.where("kept").select(*own.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with fingerprints at most 2 bits apart.

    Documents without an id stay, and so do all rows that share the smallest id.
    """
    marked = staged(docs.select("doc_id", simhash.fingerprints(F.col("text"), 3).alias("point")), "document-fingerprints")
    copies = simhash.group(marked, "point", max_bits=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(staged(copies, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    own = _plain(docs)
    found = own.withColumn("_spans", pii.spans(F.col("text")))
    masked = found.withColumn("text", pii.masked(F.col("text"), F.col("_spans")))
    n_chars = F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return masked.withColumn("n_chars", n_chars).select(*own.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the target weights of their sources take them."""
    own = _plain(docs)
    return mixing.repeat(mixing.mix(own, F.size(words(F.col("text"))))).select(*own.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of up to 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, path, end_id=2)


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed sequences."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
