"""Main text of web pages, by inferring a wrapper for each host.

A page becomes a stream of block tags and text slots. Repeats side by side are folded
into one repeated group, so a list of six entries and one of ten look alike. The streams
of a host are then aligned one after another: what only some pages have becomes optional,
what repeats becomes a repeated group, and texts become slots. The result is a regular
expression without alternatives, the host's wrapper. The wrapper shows which container
holds the pages' articles; slots of menus, notices, comments and the like don't count.
Where no container is marked as the main one, all other slots are main text, except those
with the same text on many pages of the host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import fresh, staged

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|iframe|title)\b(?:[^>\"']++|\"[^\"<]*\"|'[^'<]*'|[\"'])*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"<]*\"|'[^'<]*'|[\"'])*+)>"
    r"|<[!?][^>]*+>"
    r"|(?P<text>[^<]++|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags whose content is no text of the page. One that is never closed has no content.
HIDDEN = frozenset("svg object button".split())
#: Tags that hold others and take part in a container's path.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table figure blockquote details dialog menu".split())
#: Containers that never hold main text, by tag, and by a name in their class, id or role.
SIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb breadcrumbs header footer sidebar aside widget "
    "cookie cookies consent notice notices alert popup modal newsletter subscribe signup login comment comments reply replies disqus respond share sharing social "
    "related recommended pagination pager copyright legal search form contentinfo complementary".split())
MAIN_WORDS = frozenset("article articlebody main content post entry story".split())
#: Different pages of a host that must share a text before it can count as a repeated one.
MANY = 3


#: Words that only tell a container's place or shape: site-footer is a footer, but has-sidebar is no sidebar.
PLAIN_WORDS = frozenset(
    "site page global top bottom left right primary secondary mobile desktop list item items box bar area block body section group row col column "
    "slot unit text title link links icons button buttons wrap wrapper container inner outer".split())


def _container(tag: str, attributes: str) -> str:
    """A container's name in streams and paths: its tag and the words that mark it as main or else as side matter.

    A name in its class, id or role marks side matter if it has a side word and otherwise only
    plain or main ones. Every other name with a main word marks main text, and that goes first.
    """
    main, side = set(), set()
    for name in {n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}:
        words = set(re.findall(r"[a-z]{2,}", name))
        aside = words & SIDE_WORDS
        if not aside or not words <= SIDE_WORDS | MAIN_WORDS | PLAIN_WORDS:
            main |= words & MAIN_WORDS
        elif aside != {"header"} or words.isdisjoint(MAIN_WORDS):  # an entry-header carries the article's title
            side |= aside
    return ".".join([tag, *sorted(main or (side if tag not in ("article", "main") else ()))])


def _is_side(container: str, path: tuple[str, ...]) -> bool:
    tag, *words = container.split(".")
    if tag in SIDE_TAGS:
        return True
    if tag == "header" or words == ["header"]:  # a header within the article carries its title
        return tag not in ("html", "body") and not any(_is_main(c) for c in path)
    return tag not in ("html", "body") and not SIDE_WORDS.isdisjoint(words)


def _is_main(container: str) -> bool:
    tag, *words = container.split(".")
    return tag in ("article", "main") or (tag not in ("html", "body") and not MAIN_WORDS.isdisjoint(words))


def _visible(page: str) -> Iterator[re.Match[str]]:
    """The page's tokens without hidden elements."""
    tokens = list(_TOKEN.finditer(page))
    opened: dict[str, list[int]] = {tag: [] for tag in HIDDEN}
    ends: dict[int, int] = {}
    for i, m in enumerate(tokens):
        tag = (m["tag"] or "").lower()
        if tag in HIDDEN:
            if not m["close"]:
                if tag != "svg" or not m["attributes"].endswith("/"):  # only an svg can close itself
                    opened[tag].append(i)
            elif opened[tag]:
                ends[opened[tag].pop()] = i
    i = 0
    while i < len(tokens):
        if i in ends:
            i = ends[i]
        elif (tokens[i]["tag"] or "").lower() not in HIDDEN:
            yield tokens[i]
        i += 1


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, str]]:
    """(path of containers, block tag, text) for every block of text in page order."""
    path: list[str] = []
    block, parts = "", []

    def ended() -> Iterator[tuple[tuple[str, ...], str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield tuple(path), block, text

    for m in _visible(page):
        if m["text"]:
            parts.append(m["text"])
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag in INLINE:
                if tag == "br":
                    parts.append(" ")
                continue
            yield from ended()
            if tag in CONTAINERS:
                if not m["close"]:
                    path.append(_container(tag, m["attributes"]))
                else:  # closes the nearest open container of its name, and what was left open inside
                    for i in range(len(path) - 1, -1, -1):
                        if path[i].split(".")[0] == tag:
                            del path[i:]
                            break
            block = "" if m["close"] else tag
    yield from ended()


def folded(tokens: list[str], longest: int = 8) -> list[str]:
    """Groups that repeat side by side become one token, "(a b)+"."""
    for size in range(1, longest + 1):
        out: list[str] = []
        i = 0
        while i < len(tokens):
            group, n = tokens[i: i + size], 1
            while len(group) == size and tokens[i + n * size: i + (n + 1) * size] == group:
                n += 1
            if n > 1 or (size == 1 and out and out[-1] == f"({tokens[i]})+"):
                folded_group = f"({' '.join(group)})+"
                if not out or out[-1] != folded_group:
                    out.append(folded_group)
                i += n * size
            else:
                out.append(tokens[i])
                i += 1
        tokens = out
    return tokens


def stream(page: str) -> list[str]:
    """The page as text slots named by path and block, with repeats folded."""
    return folded(["/".join([*path, block or "#"]) for path, block, _ in blocks(page)])


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """One wrapper for both; a token or group that only one of them has becomes optional, "(a)?"."""
    if not wrapper or wrapper == other:
        return other if not wrapper else wrapper
    bare = [re.sub(r"^\((.*)\)[+?]$", r"\1", t) for t in wrapper]
    bare_other = [re.sub(r"^\((.*)\)[+?]$", r"\1", t) for t in other]
    out = []
    optional = lambda tokens: [t if t.endswith(")?") else f"({t})?" for t in tokens]
    for what, a, b, c, d in SequenceMatcher(None, bare, bare_other, autojunk=False).get_opcodes():
        if what == "equal":
            out += [max(x, y, key=lambda t: (t.endswith(")?"), t.endswith(")+"))) for x, y in zip(wrapper[a:b], other[c:d])]
        else:
            out += optional(wrapper[a:b]) + [t for t in optional(other[c:d]) if t not in out[-8:]]
    return out


def main_container(wrapper: Iterable[str]) -> str:
    """The path of the outermost main container, which holds the articles; empty if no container is marked as main."""
    paths = [tuple(slot.split("/")[:-1]) for token in wrapper for slot in re.sub(r"[()+?]", "", token).split(" ") if slot]
    for p in paths:
        if not any(_is_side(c, p[:i]) for i, c in enumerate(p)):
            for i, c in enumerate(p):
                if _is_main(c):
                    return "/".join(p[: i + 1])
    return ""


def _open_blocks(page: str) -> list[tuple[tuple[str, ...], str, str]]:
    """The page's blocks outside side matter."""
    return [b for b in blocks(page) if not any(_is_side(c, b[0][:i]) for i, c in enumerate(b[0]))]


def _filled(path: tuple[str, ...], block: str, text: str) -> int:
    """A 64-bit hash of a slot and its text."""
    return int.from_bytes(blake2b("\n".join([*path, block, text]).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(page: str, container: str | None, repeated: Collection[int] = ()) -> str:
    """The main text of a page: the blocks within the host's container, or the page's own if it lacks that.

    Without a container it is all blocks but the ``repeated`` ones, or all if no other is left.
    """
    found = _open_blocks(page)
    if container:
        root = tuple(container.split("/"))
        own = [text for path, _, text in found if path[: len(root)] == root] or [text for path, _, text in found if any(_is_main(c) for c in path)]
    else:
        own = [b[2] for b in found if _filled(*b) not in repeated] if repeated else []
    return "\n".join(own or [text for _, _, text in found])


def wrappers(pages: DataFrame, host: Column, page: str = "html") -> DataFrame:
    """(host, wrapper) over all pages; the wrapper is the list of its tokens joined by line feeds.

    Each task first merges its own pages, then a host's partial wrappers are merged, so no
    task ever holds the pages of a host.
    """

    def merge(rows: Iterable[tuple[str, list[str]]]) -> pa.Table:
        merged: dict[str, list[str]] = {}
        for name, tokens in rows:
            merged[name] = align(merged.get(name, []), tokens)
        return pa.table({"host": pa.array(merged.keys(), pa.string()), "wrapper": pa.array(["\n".join(t) for t in merged.values()], pa.string())})

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], None] = {}
        for batch in batches:
            for name, text in zip(*(c.to_pylist() for c in batch.columns)):
                seen["" if name is None else name, "\n".join(stream(text or ""))] = None
            if len(seen) > 10_000:
                yield from merge((n, t.split("\n")) for n, t in seen).to_batches()
                seen.clear()
        yield from merge((n, t.split("\n")) for n, t in seen).to_batches()

    def across(partial: pa.Table) -> pa.Table:
        rows = sorted(zip(*(c.to_pylist() for c in partial.select(["host", "wrapper"]).columns)))
        return merge((name, text.split("\n")) for name, text in rows)

    partial = pages.select(host.alias("host"), F.col(page).alias("page")).mapInArrow(within_task, "host string, wrapper string")
    return partial.distinct().groupBy("host").applyInArrow(across, "host string, wrapper string")


def repeated_slots(pages: DataFrame, host: str, page: str = "html") -> DataFrame:
    """(host, repeated): hashes of the slots with the same text on at least ``MANY`` and half of the host's different pages.

    At most twice as many as a page has on average, so the list of a host stays short.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({_filled(*b) for b in _open_blocks(text or "")}) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=[host, "slots"])

    different = staged(pages.select(host, page).mapInArrow(slots, f"`{host}` string, slots array<long>").distinct(), "page-slots")
    n_pages = staged(different.groupBy(host).agg(F.count("*").alias("pages")), "host-pages")
    often = different.select(host, F.explode("slots").alias("slot")).groupBy(host, "slot").agg(F.count("*").alias("n")).where(F.col("n") >= MANY)
    return often.join(n_pages, host).where("2 * n >= pages").groupBy(host).agg(F.collect_list("slot").alias("repeated"))


def extract(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text; empty for NULL pages and pages without one.

    The host is the part of the address after the scheme; NULL addresses form one host.
    Repeated pages give equal rows, and an empty table an empty result. A column named
    text is replaced.
    """
    key, root, repeated = fresh(pages, "host", "root", "repeated")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))

    @F.arrow_udf("string")
    def container_of(found: pa.Array) -> pa.Array:
        return pa.array([main_container(w.split("\n")) for w in found.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def text_of(texts: pa.Array, roots: pa.Array, often: pa.Array) -> pa.Array:
        return pa.array([main_text(t or "", r, frozenset(o or ())) for t, r, o in zip(texts.to_pylist(), roots.to_pylist(), often.to_pylist())], pa.string())

    # Stored, so that the planner knows the size of this side before it picks the join.
    roots = staged(wrappers(pages, host, page).select(F.col("host").alias(key), container_of("wrapper").alias(root)), "wrappers")
    unmarked = roots.where(F.col(root) == "").select(key)
    shared = F.lit(None).cast("array<long>")
    if not unmarked.isEmpty():
        often = repeated_slots(pages.withColumn(key, host).join(unmarked, key, "left_semi"), key, page)
        roots = staged(roots.join(often.withColumnRenamed("repeated", repeated), key, "left"), "repeated-slots")
        shared = F.col(repeated)
    return pages.withColumn(key, host).join(roots, key, "left").withColumn("text", text_of(page, root, shared)).drop(key, root, repeated)
