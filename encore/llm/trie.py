"""The prefix trie of conversations: which openings they share and what each subtree holds.

Conversations that begin with the same turns share a path of nodes from the root, so a model
that keeps the state of a shared opening reads it once. Nodes are found by hashing prefixes
and counting, sums over subtrees by centroid decomposition of the parent-edge forest:

1. Runs of nodes with one child and no ending conversation are folded into chains. A node's
   smallest conversation and its number of conversations name its chain.
2. The number of conversations falls on the way down. Bands of it, each a thousand times the
   one before, cut the forest into components of bounded width, which are dealt to tasks.
3. A task splits each component at its centroid again and again, and adds the centroid's
   total along the path up to the component's top. A node takes part in a logarithmic number
   of splits, however unbalanced the trie is.
4. Totals of components are added to the nodes they hang from, in a higher band, which is
   next. A billion conversations take three such rounds.

No step holds a whole conversation or all conversations of a node in one task: long
conversations are cut into spans, and counts are combined before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import fresh, staged

#: Turns of a conversation handled at once, and chains in the components of one task.
SPAN, TASK_CHAINS = 10_000, 50_000
#: A band spans this many binary digits of the number of conversations.
BAND_BITS = 10
#: Characters of conversation ids that are handed on as one row.
ID_CHARS = 4096


def numbered(turns: DataFrame, conv_id: str, order: list[Column]) -> DataFrame:
    """``turns`` with ``place``, counted from 1 within each conversation in the given order.

    Turns are sorted over all tasks, so that a long conversation is spread over several.
    Turns that are equal in ``order`` may swap places, and a column ``place`` is replaced.
    """
    turns = turns.drop("place")
    part, before, n = fresh(turns, "part", "before", "n")
    dealt = staged(turns.repartitionByRange(F.col(conv_id), *order).withColumn(part, F.spark_partition_id()), "dealt-turns")
    sizes = dealt.groupBy(conv_id, part).agg(F.count("*").alias(n))
    earlier = Window.partitionBy(conv_id).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = sizes.select(conv_id, part, F.sum(n).over(earlier).alias(before)).where(F.col(before).isNotNull())
    inside = F.row_number().over(Window.partitionBy(conv_id, part).orderBy(*order))
    # Only the first conversation of a partition can have begun in an earlier one, so there is one row a partition at most.
    return dealt.join(F.broadcast(carried), [conv_id, part], "left").select(
        *turns.columns, (inside + F.coalesce(before, F.lit(0))).alias("place"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, x, y, chars, before): x and y name the turns so far, before counts the characters ahead of the turn.

    The name of a prefix is the exclusive or of a 128-bit hash of every turn with its place.
    """
    name = [F.xxhash64(F.lit(seed), F.col("place").cast("long"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
            for seed in (1, 2)]
    span = F.floor((F.col("place") - 1) / SPAN).cast("long")
    rows = staged(turns.select("conv_id", F.col("place").cast("long").alias("depth"), name[0].alias("x"), name[1].alias("y"),
                               F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"), span.alias("span")), "turn-names")
    so_far = Window.partitionBy("conv_id", "span").orderBy("depth")
    long_ones = staged(rows.where(F.col("depth") == SPAN + 1).select("conv_id"), "long-conversations")
    spans = rows.join(long_ones, "conv_id", "left_semi").groupBy("conv_id", "span").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("chars").alias("chars"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged(spans.select("conv_id", "span", F.bit_xor("x").over(earlier).alias("cx"), F.bit_xor("y").over(earlier).alias("cy"),
                                  F.sum("chars").over(earlier).alias("cc")), "carried-names")
    inside = rows.select("conv_id", "span", "depth", "chars", F.bit_xor("x").over(so_far).alias("x"), F.bit_xor("y").over(so_far).alias("y"),
                         (F.sum("chars").over(so_far) - F.col("chars")).alias("before"))
    zero = F.lit(0).cast("long")
    return inside.join(carried, ["conv_id", "span"], "left").select(
        "conv_id", "depth", "chars", F.col("x").bitwiseXOR(F.coalesce("cx", zero)).alias("x"),
        F.col("y").bitwiseXOR(F.coalesce("cy", zero)).alias("y"), (F.col("before") + F.coalesce("cc", zero)).alias("before"))


def roll_up(parent: np.ndarray, mass: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (one row a node) over the subtree of each node, by centroid decomposition.

    ``parent`` is an index, or -1 at the top of a component; parents come before their
    children. ``mass`` is what balances the splits: for each node the conversations at or
    below it. In a component, the nodes with more than half of its mass are the path from
    its top to its centroid.
    """
    parent, mass, total = parent.copy(), mass.copy(), values.copy()
    left, steps = np.arange(len(parent)), []
    centroid = np.full(len(parent), -1)
    removed = np.zeros(len(parent), bool)
    while len(left):
        top = np.where(parent < 0, np.arange(len(parent)), parent)
        while not np.array_equal(further := top[top[left]], top[left]):
            top[left] = further
        path = left[(2 * mass[left] > mass[top[left]]) | (top[left] == left)]
        centroid[top[path]] = path  # in order from top to bottom, so the last one stays
        own = centroid[top[path]]
        above, its_centroid = path[path != own], own[path != own]
        chosen = path[path == own]
        removed[chosen] = True
        below = left[(parent[left] >= 0) & removed[parent[left]]]
        steps.append((above, its_centroid, below, parent[below]))
        mass[above] -= mass[its_centroid]
        parent[below] = -1
        left = left[~removed[left]]
    for above, its_centroid, below, its_parent in reversed(steps):
        np.add.at(total, its_parent, total[below])
        total[above] += total[its_centroid]
    return total


_ROLLED = "first long, n_convs long, n_leaves long, saved long, up_first long, up_convs long, is_top boolean"


def _rolled(group: pa.Table) -> pa.Table:
    """Sums over the subtrees of the components that one task holds."""
    group = group.sort_by([("n_convs", "descending")])
    first, convs, up_first, up_convs = (group.column(c).to_pylist() for c in ("first", "n_convs", "up_first", "up_convs"))
    at = {key: i for i, key in enumerate(zip(first, convs))}
    parent = np.array([at.get(key, -1) for key in zip(up_first, up_convs)], np.int64)
    weights = np.stack([group.column(c).to_numpy() for c in ("n_leaves", "saved")], axis=1)
    total = roll_up(parent, group.column("n_convs").to_numpy().copy(), weights)
    return pa.table({"first": group.column("first"), "n_convs": group.column("n_convs"), "n_leaves": total[:, 0], "saved": total[:, 1],
                     "up_first": group.column("up_first"), "up_convs": group.column("up_convs"), "is_top": parent < 0})


def _subtree_sums(chains: DataFrame) -> DataFrame:
    """(first, n_convs, n_leaves, saved): the weights of ``chains`` summed over each subtree, band by band from below."""
    highest = chains.agg(F.max("band")).first()[0]
    sizes = dict(map(tuple, chains.groupBy("band").count().collect()))  # a number for each band, of which there are seven at most
    done: list[DataFrame] = []
    for band in range(0 if highest is None else highest + 1):
        ready = chains.where(F.col("band") == band).select("first", "n_convs", "n_leaves", "saved", "up_first", "up_convs", "home")
        if done:
            hanging = reduce(DataFrame.unionByName, done).where("is_top").groupBy(F.col("up_first").alias("first"), F.col("up_convs").alias("n_convs")).agg(
                F.sum("n_leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
            ready = ready.join(hanging, ["first", "n_convs"], "left").withColumns({
                "n_leaves": F.col("n_leaves") + F.coalesce("leaves_below", F.lit(0)), "saved": F.col("saved") + F.coalesce("saved_below", F.lit(0))})
        tasks = sizes.get(band, 0) // TASK_CHAINS + 1
        dealt = ready.select("first", "n_convs", "n_leaves", "saved", "up_first", "up_convs", F.pmod(F.xxhash64("home"), F.lit(tasks)).alias("task"))
        done.append(staged(dealt.groupBy("task").applyInArrow(_rolled, _ROLLED), "subtree-sums"))
    return reduce(DataFrame.unionByName, done).select("first", "n_convs", "n_leaves", "saved") if done else chains.select("first", "n_convs", "n_leaves", "saved")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def id_digests(members: DataFrame) -> DataFrame:
    """(first, n_convs, digest): SHA-256 of the comma-joined ``conv_id`` in ascending order for each (first, n_convs).

    Ids are joined to texts of a few thousand characters where they are sorted. The digest
    must see them one after another, so a task streams these texts and holds one at a time.
    """
    key = ["first", "n_convs"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def texts() -> Iterator[tuple]:
            for (first, convs), rows in groupby(_rows(batches), lambda r: r[:2]):
                ids, size = [], 0
                for row in rows:
                    ids.append(row[2])
                    size += len(str(row[2])) + 1
                    if size > ID_CHARS:
                        yield first, convs, ids[0], ",".join(map(str, ids))
                        ids, size = [], 0
                if ids:
                    yield first, convs, ids[0], ",".join(map(str, ids))

        yield from _batches(texts(), pa.schema([("first", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for (first, convs), rows in groupby(_rows(batches), lambda r: r[:2]):
                state = hashlib.sha256(next(rows)[3].encode())
                for row in rows:
                    state.update(b"," + row[3].encode())
                yield first, convs, state.hexdigest()

        yield from _batches(digests(), pa.schema([("first", pa.int64()), ("n_convs", pa.int64()), ("digest", pa.string())]))

    members = members.select(*key, "conv_id")
    joined = members.repartitionByRange(*members.columns).sortWithinPartitions(*members.columns).mapInArrow(
        join, "first long, n_convs long, conv_id long, ids string")
    return joined.repartition(*key).sortWithinPartitions(*key, "conv_id").mapInArrow(digest, "first long, n_convs long, digest string")


def build(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie, the textless root at depth 0 included.

    ``turns`` has conv_id, place (from 1 without gaps), role and text, where NULL counts as
    empty; ``conversations`` has every conv_id once, also of conversations without turns,
    and no NULL. Other columns are ignored. Equal conversations end at one node. Without
    conversations there is no node.

    A node has conv_id (its smallest conversation), depth, parent_conv_id (that of its parent,
    NULL for the root), n_convs, n_children, n_leaves (childless nodes in its subtree, itself
    included), saved_tokens (characters that its subtree need not repeat: for every node, those
    of its last text for each conversation but one) and ends_sha256 (digest of the ids of the
    conversations that end there, ascending and comma-joined).
    """
    rows = staged(_prefixes(turns), "prefixes")
    total, smallest = conversations.agg(F.count("*"), F.min("conv_id")).first()
    # Stored, so that the join below can split the conversations of an opening that very many share.
    nodes = staged(rows.groupBy("depth", "x", "y").agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs")), "trie-nodes")
    zero = F.lit(0).cast("long")
    root = conversations.select("conv_id", zero.alias("depth"), F.lit(smallest).cast("long").alias("first"),
                                F.lit(total).cast("long").alias("n_convs"), zero.alias("before"), zero.alias("chars"))
    paths = staged(rows.join(nodes, ["depth", "x", "y"]).select(*root.columns).unionByName(root), "trie-paths")

    down = Window.partitionBy("conv_id").orderBy("top")
    band = ((F.length(F.bin("n_convs")) - 1) / BAND_BITS).cast("int")
    steps = paths.groupBy("conv_id", "n_convs").agg(
        F.min("first").alias("first"), F.min("depth").alias("top"), F.max("depth").alias("bottom"),
        F.min("before").alias("chain_before"), F.sum("chars").alias("chars")).withColumn("band", band)
    chains = staged(steps.withColumns({
        "up_first": F.lag("first").over(down), "up_convs": F.lag("n_convs").over(down), "ends": F.lead("top").over(down).isNull(),
        "home": F.first(F.struct("first", "n_convs")).over(Window.partitionBy("conv_id", "band").orderBy("top"))}), "chains")
    own = chains.where(F.col("conv_id") == F.col("first"))
    children = own.where("up_first IS NOT NULL").groupBy(F.col("up_first").alias("first"), F.col("up_convs").alias("n_convs")).agg(
        F.count("*").alias("n_children"))
    own = staged(own.join(children, ["first", "n_convs"], "left").withColumns({
        "n_children": F.coalesce("n_children", zero), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("chars")}), "own-chains")

    facts = own.select("first", "n_convs", "top", "bottom", "chain_before", "up_first", "n_children").join(
        _subtree_sums(own), ["first", "n_convs"]).join(id_digests(chains.where("ends")), ["first", "n_convs"], "left")
    at_top, at_bottom = F.col("depth") == F.col("top"), F.col("depth") == F.col("bottom")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return paths.where(F.col("conv_id") == F.col("first")).join(staged(facts, "chain-facts"), ["first", "n_convs"]).select(
        "conv_id", "depth", F.when(at_top, F.col("up_first")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(at_bottom, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("before") - F.col("chain_before"))).alias("saved_tokens"),
        F.when(at_bottom, F.coalesce("digest", nothing)).otherwise(nothing).alias("ends_sha256"))
