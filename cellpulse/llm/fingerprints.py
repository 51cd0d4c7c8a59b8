"""Fingerprints of texts that notice when words change places.

Order MinHash: the words of a text form overlapping pairs, and a hash deals the
pairs over bins. A bin keeps its minimal pairs, repeated ones numbered by
occurrence, puts them back in text order and hashes them together. Two texts
agree in a bin only if they share these pairs in the same order, so likeness
falls with the edit distance and not just with the set of words.

Everything is a column expression. A pair is one long: 40 bits of hash above 24
bits of position, so sorting orders pairs by hash and repeated ones by
occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a k-mer, minimal k-mers kept in a bin, and bits that number the bins.
WORDS = 2
KEPT = 2
BIN_BITS = 6
POSITIONS = 24


def fingerprint(text: Column) -> Column:
    """Up to 2^BIN_BITS longs for the whole text; null and empty texts have none.

    A text of one word is a single k-mer. From the 2^24th word on, equal pairs
    count as one position.
    """
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    pairs = once(split, lambda words: F.transform(
        # The last word begins no pair, unless it is the only one.
        F.slice(words, 1, F.greatest(F.size(words) - (WORDS - 1), F.least(F.size(words), F.lit(1)))),
        lambda w, i: packed(F.xxhash64(w, F.get(words, i + 1)), i)))
    return once(once(F.sort_array(pairs), minimal_pairs), bin_hashes)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def packed(hashed: Column, position: Column) -> Column:
    top = F.shiftleft(F.shiftright(hashed, POSITIONS), POSITIONS)
    return top.bitwiseOR(F.least(position, F.lit((1 << POSITIONS) - 1)).cast("long"))


def bin_of(pair: Column) -> Column:
    return F.shiftright(pair, 64 - BIN_BITS)


def minimal_pairs(ordered: Column) -> Column:
    """The ``KEPT`` first pairs of each bin."""
    return F.filter(ordered, lambda p, i: (i < F.lit(KEPT)) | (bin_of(F.get(ordered, i - KEPT)) != bin_of(p)))


def bin_hashes(minimal: Column) -> Column:
    """One hash per bin, of its minimal pairs in text order."""
    position = F.lit((1 << POSITIONS) - 1)

    def joined(p: Column, i: Column) -> Column:
        after = F.get(minimal, i + 1)
        here, there = F.shiftright(p, POSITIONS), F.shiftright(after, POSITIONS)
        first = i == 0
        begins = first | (bin_of(F.get(minimal, i - 1)) != bin_of(p))
        both = F.when(bin_of(after) == bin_of(p),
                      F.when(p.bitwiseAND(position) <= after.bitwiseAND(position), F.xxhash64(here, there))
                      .otherwise(F.xxhash64(there, here))).otherwise(F.xxhash64(here))
        return F.when(begins, both)

    return F.filter(F.transform(minimal, joined), lambda h: h.isNotNull())


def likeness(one: Column, other: Column) -> Column:
    """Share of bins in which two fingerprints agree, 0 to 1; two empty ones are alike."""
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / most).cast("double")


def as_text(hashes: Column) -> Column:
    return F.concat_ws("", F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")))
