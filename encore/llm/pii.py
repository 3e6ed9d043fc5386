"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and international phone
numbers. A bidirectional LSTM with CRF transitions, trained on labelled spans in many
written forms, adds those that no pattern covers, such as phone numbers without a plus
sign. Every kind holds a digit or an at sign, so the tagger reads the surroundings of
these characters: overlapping windows cover each stretch, and every character takes its
tag from the window in whose middle it lies. An added span must pass the checks of its kind.
"""

from __future__ import annotations

from bisect import bisect_right
import random
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm import tagger
from encore.llm.common import release_memory

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]
SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("base", "boolean")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that no match has begun in can only match from its first digit.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")

WINDOW, STRIDE, MARGIN = 64, 32, 20


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: str, text: str) -> bool:
    digits = _digits(text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    return re.fullmatch(r"[^\s@]+@[^\s@.]+(\.[^\s@.]+)+", text) is not None


def pattern_spans(text: str) -> list[Span]:
    """The spans of the fixed patterns, by kind and start; leftmost and non-overlapping within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:  # from the at sign outwards, so that long words are read once
        start = at
        while start > end and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def as_characters(text: str) -> np.ndarray:
    """Character numbers for the tagger: ASCII as it is, other letters as "a", the rest as 127."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if (codes > 126).any():
        codes = np.array([ord(c) if c < "\x7f" else 97 if c.isalpha() else 127 for c in text], np.uint32)
    return codes.astype(np.int64)


def labelled_examples(count: int, seed: int = 3) -> Iterable[tuple[str, list[Span]]]:
    """Made-up sentences with personal data in many written forms, and with numbers that are none."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice(("an", "the", "er", "on", "re", "mo", "li", "ta", "s", "é", "ü")) for _ in range(rng.randint(1, 4)))

    def card() -> str:
        body = number(rng.choice((14, 15, 15, 15)))
        digits = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice(("", " ", "-", ".", "/")).join(digits[i: i + 4] for i in range(0, len(digits), 4))

    def phone() -> str:
        mark = rng.choice(("({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}", "({}) {} {}", "({}){}-{}"))
        return rng.choice(("", "", "+1 ", "1-", "+49 ", "001 ")) + mark.format(number(3), number(3), number(4))

    makers = {
        "email": lambda: f"{word()}{rng.choice(('', '.', '_'))}{number(rng.randint(0, 2))}{rng.choice('abc')}@{word()}{number(rng.randint(0, 1))}.{rng.choice(('com', 'example.com', 'org', 'de'))}",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), "card": card, "phone": phone}
    others = (lambda: number(rng.randint(1, 8)), lambda: f"{number(4)}-{number(2)}-{number(2)}", lambda: f"{number(2)}:{number(2)}", lambda: f"{number(2)}.{number(2)} %",
              lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40)), lambda: f"v{number(1)}.{number(1)}.{number(1)}", lambda: f"{number(1)},{number(3)},{number(3)}",
              lambda: f"{number(4)}-{number(4)}", lambda: f"@{word()}", lambda: number(rng.randint(20, 30)), lambda: f"#{number(12)}x{number(3)}")
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 6))), []
        for _ in range(rng.randint(1, 2)):
            text += rng.choice((" ", " ", ", ", ": ", "\n"))
            kind = rng.choice((*KINDS, "phone", None, None))
            item = makers[kind]() if kind else rng.choice(others)()
            if kind:
                spans.append((kind, len(text), len(text) + len(item)))
            text += item + rng.choice(("", "", ".", ",")) + " " + " ".join(word() for _ in range(rng.randint(0, 5)))
        yield text, spans


@lru_cache(maxsize=2)
def trained(examples: int = 3000) -> tagger.Params:
    """The tagger fitted on ``examples`` labelled sentences. Tags: 0 outside, then begin and inside of each kind."""
    chars, tags = np.full((examples, WINDOW), 32), np.zeros((examples, WINDOW), np.int64)
    for row, (text, spans) in enumerate(labelled_examples(examples)):
        own = np.zeros(len(text), np.int64)
        for kind, start, end in spans:
            own[start:end] = 2 * KINDS.index(kind) + 2
            own[start] -= 1
        first = max(0, (len(text) - WINDOW) // 2)
        n = len(own[first: first + WINDOW])
        chars[row, :n], tags[row, :n] = as_characters(text)[first: first + WINDOW], own[first: first + WINDOW]
    return tagger.train(chars, tags, 128, 2 * len(KINDS) + 1)


def _window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every stretch around a digit or an at sign."""
    starts, covered = [], -1
    for m in _HINT.finditer(text):
        while m.start() + MARGIN > covered:
            start = max(m.start() - MARGIN, starts[-1] + STRIDE if starts and covered > m.start() - MARGIN else 0)
            starts.append(start)
            covered = start + WINDOW
    return starts


def tagged_spans(texts: list[str], model: tagger.Params, batch: int = 1024) -> list[list[Span]]:
    """What the tagger finds in each text, before any check."""
    windows = [(i, s) for i, text in enumerate(texts) for s in _window_starts(text)]
    chars = {i: as_characters(texts[i]) for i in {i for i, _ in windows}}
    tags = {i: np.zeros(len(c), np.int64) for i, c in chars.items()}
    depth = {i: np.full(len(c), -1) for i, c in chars.items()}
    middle = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for first in range(0, len(windows), batch):
        part = windows[first: first + batch]
        block = np.full((len(part), WINDOW), 32)
        for row, (i, s) in enumerate(part):
            own = chars[i][s: s + WINDOW]
            block[row, : len(own)] = own
        for (i, s), found in zip(part, tagger.decode(model, block)):
            n = len(chars[i][s: s + WINDOW])
            deeper = middle[:n] > depth[i][s: s + n]
            tags[i][s: s + n][deeper], depth[i][s: s + n][deeper] = found[:n][deeper], middle[:n][deeper]
    out: list[list[Span]] = [[] for _ in texts]
    for i, own in tags.items():
        kinds = (own + 1) // 2
        begins = np.flatnonzero((kinds > 0) & ((own % 2 == 1) | (np.r_[0, kinds[:-1]] != kinds)))
        for start in begins:
            end = start + 1
            while end < len(own) and own[end] == 2 * kinds[start]:
                end += 1
            out[i].append((KINDS[kinds[start] - 1], int(start), int(end)))
    return out


class Ranges:
    """Parts of a text, joined where they overlap, so that one search tells whether a span touches any."""

    def __init__(self, parts: list[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(parts):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touch(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def find(texts: list[str], model: tagger.Params) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind and start, with True for those of the fixed patterns."""
    hinted = [i for i, text in enumerate(texts) if _HINT.search(text)]
    out: list[list[tuple[str, int, int, bool]]] = [[] for _ in texts]
    for i, added in zip(hinted, tagged_spans([texts[i] for i in hinted], model)):
        text, base = texts[i], pattern_spans(texts[i])
        numbers = [(m.start(), m.end()) for m in _CARD.finditer(text) if len(_digits(m[0])) > 12]  # long numbers are cards or nothing
        taken = Ranges([(s, e) for _, s, e in base])
        taken_or_number = Ranges([(s, e) for _, s, e in base] + numbers)
        spans = [(*s, True) for s in base]
        for kind, start, end in added:
            blocked = taken if kind in ("card", "email") else taken_or_number
            if _valid(kind, text[start:end]) and not blocked.touch(start, end):
                spans.append((kind, start, end, False))
        out[i] = sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))
    return out


def spans(text: Column) -> Column:
    """An array of (kind, start, end, base) for every text, in code points; empty for a NULL text."""
    model = trained()

    @F.arrow_udf(T.ArrayType(SPAN))
    def search(texts: pa.Array) -> pa.Array:
        found = find([t or "" for t in texts.to_pylist()], model)
        release_memory()
        return pa.array([[dict(zip(SPAN.names, s)) for s in own] for own in found],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))

    return search(text)


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["done"].alias("done"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["done"], gap, F.lit("<"), s["kind"], F.lit(">")).alias("done")))

    rest = F.aggregate(ordered, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, rest).otherwise(text)
