"""Mixing sources to target weights by nested hash thresholds, as DataFrame operations only.

A source's target is met with whole documents: every document is taken as often as
the target holds the whole source, and the rest of the budget goes to the documents
with the lowest hashes. The threshold is not found by sorting. Sizes are summed by
source, size class and leading hash bits; buckets below the budget are taken whole,
and only the bucket in which a budget ends is looked at again with the next bits.
Size classes keep long and short documents in proportion. In the end the boundary of a class
is one hash. What the classes of a source still owe is filled with the next documents at
their boundaries, largest first, so a source ends within about one short document of its target.
No source's size or documents change which documents another source gives for its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import fresh, staged

#: Bits of a document's hash, and how many of them each look at the boundary buckets adds.
HASH_BITS, BITS_PER_LEVEL = 60, 12
#: Documents past the boundary of a size class, as expected from its number of hashes, that can fill what its source still owes.
NEAR = 50


def targets(sizes: DataFrame, source: str, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """One row per source with source_size and target.

    Sources are ordered by code point, NULL last, and get the weights in turn. The
    total is ``share`` times all sizes. No target exceeds ``max_repeats`` times its
    source's size; what a capped source can't take goes to the others by weight. That
    is solved in closed form: with the sources ordered by cap per unit of weight, the
    capped ones come first, and one level per unit of weight serves all others.
    """
    per_source = sizes.groupBy(source).agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col(source).asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = per_source.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1),
        "cap": F.col("source_size") * float(max_repeats),
    })
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col(source).asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn(
        "level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The level rises up to the first source that isn't capped and falls after it, so the highest one serves all.
    return levels.withColumn("served", F.max("level").over(everything)).select(
        source, "source_size", F.least(F.col("cap"), F.col("served") * F.col("weight")).alias("target"))


def _opened(sizes: DataFrame, bounds: DataFrame, width: int | Column) -> DataFrame:
    """The documents whose hash lies in the open range of their group and size class."""
    return sizes.join(bounds, ["group", "class"]).where(
        (F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + width))


def _narrowed(sizes: DataFrame, bounds: DataFrame, span: int) -> DataFrame:
    """The boundaries after looking at one more group of hash bits.

    ``bounds`` has, for each group and size class, where its open range of hashes starts
    (``low``) and how many words that range owes. The range is cut into buckets of
    ``span`` hashes; the bucket in which the budget ends is the next open range.
    """
    width = span << BITS_PER_LEVEL
    hist = _opened(sizes, bounds, width).groupBy("group", "class", "low", "owed",
                          F.expr(f"(key - low) div {span}").alias("bucket")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("group", "class").orderBy("bucket")
    ends = hist.withColumn("upto", F.sum("size").over(upto)).groupBy("group", "class", "low", "owed").agg(
        F.min(F.when(F.col("upto") > F.col("owed"), F.struct("bucket", (F.col("upto") - F.col("size")).alias("before")))).alias("end"),
        F.sum("size").alias("total"))
    # A class with no document left in its range has no row in ``ends`` and stays as it is.
    return bounds.join(ends.select("group", "class", "end", "total"), ["group", "class"], "left").select(
        "group", "class",
        F.coalesce(F.col("low") + F.col("end.bucket") * span, F.col("low") + width).alias("low"),
        (F.col("owed") - F.coalesce(F.col("end.before"), F.col("total"), F.lit(0))).alias("owed"))


def _fitted(open_docs: DataFrame, owed: DataFrame) -> DataFrame:
    """The boundary documents (group, key, size) that fill what is owed to their group, largest first.

    Documents with equal hash and size are taken together or not at all.
    """
    units = open_docs.groupBy("group", "key", "size").agg((F.count("*") * F.col("size")).alias("words")).groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("words", "size", "key")), asc=False).alias("units"))
    fits = F.aggregate(
        "units", F.struct(F.col("owed").alias("left"), F.array().cast("array<struct<words:bigint,size:bigint,key:bigint>>").alias("taken")),
        lambda state, unit: F.when(unit["words"] > state["left"], state).otherwise(F.struct(
            (state["left"] - unit["words"]).alias("left"), F.concat(state["taken"], F.array(unit)).alias("taken"))),
        lambda state: state["taken"])
    return units.join(owed, "group").select("group", F.explode(fits).alias("unit")).select("group", "unit.key", "unit.size")


def mix(docs: DataFrame, size: Column, source: str = "source", identity: Sequence[str] = ("doc_id",),
        weights: Sequence[int] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """``docs`` with the columns size, source_size, target and copies (how often the mix takes the document).

    ``identity`` names the columns whose hash decides which documents come first, so a
    rerun takes the same ones; rows that agree in them and in size are taken together. Documents of size zero or NULL get no copies. NULL is a
    source of its own. ``docs`` is read twice, so pass a stored table if it is costly.
    Columns of the names above are replaced; an empty table gives an empty result.
    """
    key, group, klass, whole = fresh(docs, "key", "group", "class", "whole")
    keyed = docs.drop("source_size", "target", "copies").withColumn("size", F.coalesce(size, F.lit(0)).cast("long")).withColumns({
        key: F.shiftrightunsigned(F.xxhash64(*identity), 64 - HASH_BITS),
        group: F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        klass: F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)).cast("double"))).cast("int"),
    })
    sizes = staged(keyed.select(F.col(source).alias("source"), F.col(group).alias("group"), F.col(key).alias("key"),
                                F.col(klass).alias("class"), "size"), "mix-sizes")
    goals = staged(targets(sizes, "source", weights, share, max_repeats).select(
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("group"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ), "mix-targets")

    sizes = sizes.where("size > 0").drop("source")
    rest = (F.col("target") - F.col("whole") * F.col("source_size")) / F.col("source_size")
    classes = staged(sizes.groupBy("group", "class").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "mix-classes")
    bounds = staged(classes.join(goals, "group").select(
        "group", "class", F.lit(0).cast("long").alias("low"), F.floor(F.col("size") * rest).cast("long").alias("owed")), "mix-bounds")
    span = 1 << HASH_BITS
    while span > 1:
        span >>= BITS_PER_LEVEL
        bounds = staged(_narrowed(sizes, bounds, span), "mix-bounds")
    reach = F.least(F.lit(NEAR) / F.col("n"), F.lit(1.0)) * float(1 << HASH_BITS)
    near = bounds.join(classes.select("group", "class", reach.cast("long").alias("reach")), ["group", "class"])
    open_docs = _opened(sizes, near, F.col("reach")).select("group", "key", "size")
    owed = bounds.groupBy("group").agg(F.sum("owed").alias("owed"))
    fitted = staged(_fitted(open_docs, owed), "mix-fitted")

    rename = {"group": group, "class": klass, "key": key}
    return (keyed.join(goals.withColumnsRenamed(rename | {"whole": whole}), group, "left")
            .join(bounds.drop("owed").withColumnsRenamed(rename | {"low": f"{key}_low"}), [group, klass], "left")
            .join(fitted.withColumn(f"{key}_fits", F.lit(1)).withColumnsRenamed(rename), [group, key, "size"], "left")
            .withColumn("copies", F.when(F.col("size") == 0, 0).otherwise(
                F.col(whole) + F.when(F.col(key) < F.col(f"{key}_low"), 1).otherwise(F.coalesce(F.col(f"{key}_fits"), F.lit(0)))
            ).cast("int"))
            .drop(key, group, klass, whole, f"{key}_low", f"{key}_fits"))


def repeat(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each document as often as it is taken."""
    copy, = fresh(mixed, "copy")
    return mixed.where("copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies")))).drop(copy)
