"""Quality rules with host verdicts, as DataFrame operations only.

Every document is measured against fixed rules. Rule failures are then summed by
host (the document's source), and each host's failure rate is shrunk towards the
corpus with a beta prior whose strength is estimated from the spread of the host
rates. The host's verdict is what speaks for or against its documents before they are
looked at: where failures are likelier than in the corpus the limits are drawn closer,
and where they are rarer they give way, by the root of the ratio of the odds and by half
at most. So hosts decide on borderline documents only. On a host whose shrunk rate stays
below ``forgive_below`` a single failed rule is put down to an unusual but sound page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import fresh, staged, words

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; a share is a number of cases per word or per line."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_shouts_per_word: float = 0.3
    max_repeated_lines: float = 0.5
    forgive_below: float = 0.01
    most_leeway: float = 2.0


def _repeated_window_words(word_list: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting (hash, position) pairs puts equal
    windows side by side, so each one is compared with its two neighbours only.
    """
    last = F.size(word_list) - 2
    hashes = F.transform(F.sequence(F.lit(1), last),
                         lambda i: F.xxhash64(F.get(word_list, i - 1), F.get(word_list, i), F.get(word_list, i + 1)))
    return F.when(last < 2, F.lit(0)).otherwise(_covered(hashes))


def _covered(hashes: Column) -> Column:
    """Words covered by the windows whose hash is not unique in the array."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    shifted = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), pairs)
    repeated = F.filter(
        F.zip_with(pairs, shifted, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda x: x.isNotNull())
    starts = F.array_distinct(F.flatten(repeated))
    covered = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_shouts.

    A NULL or empty text has zero everywhere. Columns of these names are replaced.
    """
    w, lines = fresh(docs, "words", "lines")
    body = F.coalesce(F.col(text), F.lit(""))
    measured = docs.withColumns({
        w: words(F.col(text)),
        lines: F.filter(F.split(body, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != ""),
    }).withColumns({
        "n_words": F.size(w).cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"),
        "n_shouts": (F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit("")))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": _repeated_window_words(F.col(w)).cast("long"),
    })
    return measured.drop(w, lines)


def host_rates(failures: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host with ``rate``, its failure rate shrunk by an empirical beta prior, and ``mean``, that of the corpus.

    The prior's mean is the corpus rate. Its strength follows from how much the host
    rates differ beyond chance (moments of the beta-binomial): hosts that all look
    alike are pulled together, hosts that truly differ keep their own rate.
    """
    per_host = staged(failures.groupBy(host).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("double")).alias("bad")), "host-failures")
    n, bad, mean = F.col("n"), F.col("bad"), F.col("mean")
    corpus = per_host.agg(F.sum(n).alias("total"), F.count("*").alias("hosts"), (F.sum(bad) / F.sum(n)).alias("mean"))
    compared = per_host.crossJoin(F.broadcast(corpus))
    spread = compared.agg((F.sum(n * F.pow(bad / n - mean, 2)) / F.sum(n)).alias("spread"))
    chance = mean * (1 - mean)
    # Between-host variance left after the binomial noise; none left means a very strong prior.
    between = F.greatest(F.col("spread") - chance * F.col("hosts") / F.col("total"), chance * 1e-4)
    strength = F.when(chance > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.lit(1.0))
    return (compared.crossJoin(F.broadcast(spread)).withColumn("strength", strength)
            .select(host, ((bad + mean * F.col("strength")) / (n + F.col("strength"))).alias("rate"), "mean"))


def judge(measured: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """A table from ``measure`` with the columns base_failed, n_failed, host_rate and kept.

    ``measured`` is read twice (host rates, then verdicts), so pass a stored table. NULL
    hosts form one host. Repeated rows are judged alike. An empty table gives an empty
    result. Columns of the names above are replaced.
    """
    def broken(leeway: Column) -> Column:
        """How many rules a document breaks when their limits are multiplied by ``leeway``."""
        per_word = F.greatest(F.col("n_words"), F.lit(1)) * leeway
        soft = [
            F.col("n_symbols") > rules.max_symbols_per_word * per_word,
            F.col("n_shouts") > rules.max_shouts_per_word * per_word,
            F.col("n_dup_lines") > rules.max_repeated_lines * F.greatest(F.col("n_lines"), F.lit(1)) * leeway,
        ]
        return sum((rule.cast("int") for rule in soft), F.lit(0))

    key, mean = fresh(measured, "host", "mean")
    marked = measured.drop("host_rate", "n_failed").withColumns({
        key: F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")),  # NULL hosts join too
        "base_failed": (F.col("n_words") < rules.min_words)
        | (F.col("n_repeat_words") > rules.max_repeated_share * F.col("n_words")),
    })
    failed = F.col("base_failed") | (broken(F.lit(1.0)) > 0)
    # Stored, so that the planner knows the size of this side before it picks the join.
    rates = staged(host_rates(marked.select(key, failed.alias("failed")), key, "failed"), "host-rates")
    odds = lambda rate: rate / (1 - rate)
    known = (F.col(mean) > 0) & (F.col(mean) < 1) & (F.col("host_rate") > 0) & (F.col("host_rate") < 1)
    leeway = F.when(known, F.least(F.greatest(F.sqrt(odds(F.col(mean)) / odds(F.col("host_rate"))), F.lit(1 / rules.most_leeway)),
                                   F.lit(rules.most_leeway))).otherwise(1.0)
    forgiven = (F.col("n_failed") == 1) & (F.col("host_rate") < rules.forgive_below)
    return (marked.join(rates.withColumnsRenamed({"rate": "host_rate", "mean": mean}), key, "left")
            .withColumn("n_failed", broken(leeway)).drop(key, mean)
            .withColumn("kept", ~F.col("base_failed") & ((F.col("n_failed") == 0) | forgiven)))
