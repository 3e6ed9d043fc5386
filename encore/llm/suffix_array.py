"""Suffix arrays by difference cover, in numpy."""

from __future__ import annotations

import numpy as np

#: Longest text that ``suffix_order`` takes: keys of three symbols must fit 63 bits.
LONGEST = 2_000_000


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (whole numbers from 1), in lexicographic order.

    The suffixes at two of every three places are the sample. Sorting their first three
    symbols names them; where names repeat, the string of names is sorted the same way. The
    other suffixes are then one symbol and a sample suffix, and are merged in.
    """
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    symbols = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    base = int(symbols.max()) + 1
    # With n = 1 mod 3 the empty suffix joins the sample, so that the first part of the names ends in a lowest one.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    triple = (symbols[sample] * base + symbols[sample + 1]) * base + symbols[sample + 2]
    order = np.argsort(triple)
    new = np.concatenate([[True], triple[order][1:] != triple[order][:-1]])
    if not new.all():
        names = np.empty(len(sample), np.int64)
        names[order] = np.cumsum(new)
        order = suffix_order(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)

    most = len(sample) + 1
    one = lambda i: symbols[i] * most + rank[i + 1]
    two = lambda i: (symbols[i] * base + symbols[i + 1]) * most + rank[i + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(one(rest))]
    sampled = sample[order]
    sampled = sampled[sampled < n]
    first, second = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    place = np.arange(len(rest)) + np.searchsorted(one(first), one(rest)) + np.searchsorted(two(second), two(rest))
    out = np.full(n, -1, np.int64)
    out[place] = rest
    out[out < 0] = sampled
    return out
