"""Packing tokenized documents into sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many full
sequences as fit, then one piece for each binary digit of the rest. Each piece is a
sequence of its own, and sequences of one length form a bucket from which batches are
drawn, so there is no padding and no sequence holds parts of two documents.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.common import release_memory

#: Words whose ids a worker remembers before it starts afresh, and bytes of ids that it gathers before it hands them on.
REMEMBERED, SENT_BYTES = 200_000, 2_000_000
#: How texts are split, by a tokenizer whose parts can be encoded one by one.
RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PARTS, _ID = regex.compile(RULE), attrgetter("id")


def _byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    others = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + i for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Ids of words as little-endian unsigned 32-bit bytes.

    A tokenizer that lower-cases a text, splits it by ``RULE`` and never joins the parts gives
    a word the same ids everywhere. Then words are looked up, and only new ones encoded. With
    a tokenizer of any other kind whole texts are encoded, as are texts with special tokens or
    the capital sigma, whose lower case depends on its place.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] + ["\u03a3"]
        told = lambda part, steps: json.loads(part.__getstate__()).get(steps, []) if part else []
        before, split = told(self.tokenizer.normalizer, "normalizers"), told(self.tokenizer.pre_tokenizer, "pretokenizers")
        self.by_word = ([n["type"] for n in before] == ["NFC", "Replace", "Lowercase"] and before[1]["content"] == " "
                        and [n["type"] for n in split] == ["Split", "ByteLevel"] and split[0]["pattern"] == {"Regex": RULE}
                        and split[0]["invert"] and not split[1]["use_regex"] and not split[1]["add_prefix_space"])

    def __missing__(self, key: bytes) -> bytes:
        word = key.decode()
        if word.isalpha():
            parts = [word]
        elif word[-1] in ".,;:!?" and word[:-1].isalpha():
            parts = [word[:-1], word[-1]]
        else:
            parts = _PARTS.findall(word)
        if parts == [word]:
            written = key.decode("latin-1").translate(self.letters)
            ids = array("I", map(_ID, self.model.tokenize(written))).tobytes()
        else:
            ids = b"".join([self[part.encode()] for part in parts])
        self[key] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """The ids of a text."""
        if not self.by_word or any(s in text for s in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, (text if text.isascii() else unicodedata.normalize("NFC", text)).lower().encode().split()))


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def pieces(n_tokens: int, longest: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document, longest first; ``longest`` is a power of two."""
    start = 0
    while start < n_tokens:
        length = min(longest, 1 << ((n_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096, text: str = "text") -> DataFrame:
    """One row per piece: the columns of ``docs`` but the text, and start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are little-endian unsigned 32-bit numbers; each document ends with ``end_id``,
    so a NULL or empty text is one piece of one token. Columns of these names are replaced.
    The tokenizer's file must be at ``tokenizer_path`` on every executor.
    """
    added = T.StructType.fromDDL("start long, length long, ids binary, doc_tokens long")
    kept = docs.drop(*added.names, "sequence_id", "offset")
    others = kept.select(*[c for c in kept.columns if c != text]).schema
    names = [*others.names, *added.names]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        tokenizer, end = _tokenizer(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, waiting = [], 0
            for i, t in enumerate(batch.columns[-1]):
                ids = tokenizer.ids(t.as_py() or "") + end
                n = len(ids) // 4
                rows += [(i, s, k, ids[4 * s: 4 * (s + k)], n) for s, k in pieces(n, longest)]
                waiting += len(ids)
                if waiting > SENT_BYTES or i + 1 == len(batch):
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [c.take(pa.array(at)) for c in batch.columns[:-1]]
                        + [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                        names=names)
                    rows, waiting = [], 0

    cut_up = kept.select(*others.names, text).mapInArrow(cut, T.StructType(others.fields + added.fields))
    return cut_up.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
