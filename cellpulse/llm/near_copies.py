"""Documents that share most of their five-word shingles.

The join is exact. Two sets of sizes s and t with a Jaccard similarity of 3/4 or
more differ in at most H = (s + t) / 7 shingles. The universe of shingle hashes
is cut into segments, more than H of which are filled in each set, so the two
sets agree on at least one whole filled segment.

* Each set is cut by the scheme of its size band, and of the next band where a
  partner may lie there; a segment's content is folded into one code.
* A set with more than H codes found nowhere else has no partner. This settles
  nearly all documents before anything is compared. Of the others, only the
  rarest codes are looked up, as many as H asks for, so passages that many
  documents share cost little.
* What is left is compared in full: first every set with the most
  typical one that shares many of its codes, then only sets that are still in
  different components and whose parity bits allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.operators.components import components, discard, stored
from cellpulse.llm.shared_codes import MIX, mixed, shared_codes
from cellpulse.llm.texts import Memory, id_and_text, map_columns, table

#: Words in a shingle.
WORDS = 5
#: Largest set of the first size band; the bands' ends double.
FIRST_BAND = 256
#: Parity bits of a set in the smallest class, and the most shingles it has there; both double from class to class.
PARITY_BITS, PARITY_SIZE = 512, 128


class WordHashes(Memory):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        self.keep(word, value)
        return value


HASHES = WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles.

    Words are what lies between ASCII white space, with A-Z in lower case. A
    text of fewer than five words is one shingle, a text without words has none.
    """
    words = text.encode().lower().split()
    hashed = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    n = max(len(hashed) - WORDS + 1, min(1, len(hashed)))
    value = np.full(n, min(len(words), WORDS), np.uint64)
    for k in range(min(WORDS, len(words))):
        value = mixed(value * MIX + hashed[k:k + n])
    return np.unique(value)


def segments_of(band: int) -> int:
    """Segments for sets of at most ``FIRST_BAND << band`` shingles.

    About 0.29 of the largest size may differ. With this many segments, all but
    a vanishing share of sets (below 1 in 10^9) fill more than that.
    """
    top = FIRST_BAND << band
    return int(0.33 * top + 5 * top ** 0.5)


def band_of(size: int) -> int:
    return max(0, (size - 1).bit_length() - (FIRST_BAND - 1).bit_length())


def segment_codes(found: np.ndarray, band: int) -> np.ndarray:
    """Codes of the set's filled segments; in the smallest band every shingle is a segment."""
    if not band:
        return mixed(found)
    place = ((found >> np.uint64(32)) * np.uint64(segments_of(band))) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return mixed(np.add.reduceat(mixed(found + np.uint64(band)), starts) ^ (place[starts] * MIX))


def codes_by_scheme(found: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each scheme in which a partner may lie: two bounds on unshared codes, and the codes.

    With as many unshared codes as the first number, a set has no partner. With
    more than the second it need not look for one, as the partner will. In the
    smallest band codes are single shingles: a partner lacks at most a quarter of
    them, and of two partners one has at most a seventh that no other set has.
    """
    size = len(found)
    band = band_of(size)
    top, partner = FIRST_BAND << band, 4 * size // 3
    apart = (size + min(top, partner)) // 7
    if size and not band:
        yield size // 4 + 1, size // 7, segment_codes(found, 0)
    elif size:
        yield apart + 1, apart, segment_codes(found, band)
    if size and partner > top:
        apart = (size + partner) // 7
        yield apart + 1, apart, segment_codes(found, band + 1)


def with_shingles(docs: DataFrame, schema: str, rows) -> DataFrame:
    """Apply ``rows(doc_id, shingles)`` to every whole text."""
    def each(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            yield from rows(doc_id, shingles(text))
    return map_columns(docs, schema, each)


def set_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``digest``, equal for equal sets."""
    return with_shingles(docs, "doc_id long, n_shingles long, digest binary", lambda doc_id, found: [
        (doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()))])


def set_codes(text: str) -> tuple[bytes, list[tuple[int, int, np.ndarray]]]:
    found = shingles(text)
    return xxhash.xxh3_128_digest(found.tobytes()), list(codes_by_scheme(found))


def candidates(docs: DataFrame, first_of: DataFrame) -> DataFrame:
    """Codes by which distinct sets may find partners: ``doc_id``, ``code``, ``weight``, ``probe``.

    ``first_of`` has the ``first`` document of every set that has copies. A
    ``probe`` is one of the rarest codes that a set must look up; a partner owns
    at least one of them. ``weight`` sums up how many owners the set's codes have:
    it is largest for the text from which others were made.
    """
    own = Window.partitionBy("doc_id", "wide")
    found = shared_codes(docs, set_codes).join(first_of.hint("shuffle_hash"), "doc_id", "left_anti")
    return (found.withColumn("shared", F.count(F.lit(1)).over(own))
            .withColumn("nth", F.row_number().over(own.orderBy("owners", "code")))
            .withColumn("look_up", F.col("spare") + F.col("shared"))
            .withColumn("weight", F.sum("owners").over(own))
            .withColumn("probe", (F.col("nth") <= F.col("look_up")) & (F.col("asks") + F.col("shared") >= 0))
            .select("doc_id", "code", "weight", "probe",
                    (F.col("look_up") > 0).alias("open"))
            .where("open").drop("open"))


def parity_class(size: int) -> int:
    return max(0, (size - 1).bit_length() - (PARITY_SIZE - 1).bit_length())


def parity(found: np.ndarray) -> list[int]:
    """For each of several places per shingle whether an odd number of shingles falls there, as longs.

    A shingle that only one of two sets has flips one bit, so the sets differ in
    at least as many shingles as bits.
    """
    places = PARITY_BITS << parity_class(len(found))
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def comparable(sets: DataFrame) -> DataFrame:
    """``sets`` with their parity bits as they are and as the class below has them.

    Partners differ by a third in size at most, so they meet in the lower of
    their own classes. Half as many places are the two halves, one upon the other.
    """
    half = (F.size("bits") / 2).cast("int")
    folded = F.zip_with(F.slice("bits", F.lit(1), half), F.slice("bits", half + 1, half), lambda x, y: x.bitwiseXOR(y))
    own = F.struct(F.size("bits").alias("width"), "bits")
    both = F.when(F.size("bits") > PARITY_BITS // 64, F.array(own, F.struct(half.alias("width"), folded.alias("bits"))))
    return (sets.withColumn("own_width", F.size("bits"))
            .select(*[c for c in sets.columns if c != "bits"], "own_width", F.inline(both.otherwise(F.array(own)))))


def may_link() -> Column:
    """Whether sizes (``n_a``, ``n_b``) and parity bits (``bits_a``, ``bits_b``) allow a similarity of 3/4."""
    differing = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return F.when(4 * F.least("n_a", "n_b") >= 3 * F.greatest("n_a", "n_b"), 7 * differing <= F.col("n_a") + F.col("n_b"))


def linked(one: bytes, other: bytes) -> bool:
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 75 * (len(a) + len(b) - common)


def similar(one: str, other: str) -> Column:
    """Whether the sets in two binary columns are linked."""
    @F.pandas_udf("boolean")
    def are_linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(x, y) for x, y in zip(a, b)])

    return are_linked(one, other)


def code_hubs(codes: DataFrame) -> DataFrame:
    """The ``hub`` of each code, its heaviest owner."""
    return codes.groupBy("code").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"))


def nearest_hubs(codes: DataFrame) -> DataFrame:
    """For each set (``doc_id``) the ``hub`` of most of its codes."""
    votes = codes.join(code_hubs(codes), "code").groupBy("doc_id", "hub").agg(
        F.when(F.col("doc_id") == F.col("hub"), 0).otherwise(F.count(F.lit(1))).alias("votes"))
    return votes.groupBy("doc_id").agg(F.max_by("hub", F.struct("votes", "hub")).alias("hub"))


def still_apart(codes: DataFrame, known: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of sets in different components that may be linked.

    Sets that share a code also share its hub. They meet there, once for most
    pairs, instead of at each of the many codes that they share.
    """
    placed = (codes.join(known.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    open_codes = (placed.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.max_by("doc_id", F.struct("weight", "doc_id")).alias("hub"))
                  .where("low < high").select("code", "hub"))
    at_hubs = placed.join(open_codes, "code").groupBy("hub", "doc_id", "component").agg(F.max("probe").alias("probe"))
    apart = at_hubs.join(comparable(sets.select("doc_id", "n", "bits")), "doc_id")
    asked = apart.where("probe").select("hub", "width", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "component", "n", "own_width", "bits")])
    others = apart.select("hub", "width", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "component", "n", "own_width", "bits")])
    return (asked.join(others, ["hub", "width"]).where(F.col("width") == F.least("own_width_a", "own_width_b"))
            .where("component_a <> component_b").where(may_link())
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())


def link_sets(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """``id`` and ``component`` for distinct sets that have a partner among other sets."""
    firsts = digests.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"),
                                                                   F.count(F.lit(1)).alias("size"))
    copies = digests.join(firsts.where("size > 1"), "digest").where("doc_id > first").select("doc_id")
    codes = stored(candidates(docs, copies), "codes")
    hubs = stored(nearest_hubs(codes), "hubs")
    sets = stored(with_shingles(docs.join(hubs.select("doc_id").hint("shuffle_hash"), "doc_id"),
                                "doc_id long, shingles binary, n int, bits array<long>",
                                lambda doc_id, found: [(doc_id, found.tobytes(), len(found), parity(found))]), "shingles")
    whole = sets.select("doc_id", "shingles")
    near = hubs.where("doc_id <> hub")
    hub_sets = whole.join(near.select(F.col("hub").alias("doc_id")).distinct(), "doc_id", "left_semi")
    links = stored(whole.toDF("a", "set_a").join(near.toDF("a", "b"), "a").join(hub_sets.toDF("b", "set_b"), "b")
                   .where(similar("set_a", "set_b")).select("a", "b"), "links")
    pairs = stored(still_apart(codes, components(links), sets), "pairs")
    discard(codes, hubs)
    some = whole.join(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "doc_id", "left_semi")
    more = stored(pairs.join(some.toDF("a", "set_a"), "a").join(some.toDF("b", "set_b"), "b")
                  .where(similar("set_a", "set_b")).select("a", "b"), "links")
    discard(sets, pairs)
    return components(links.union(more))


def near_copy_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest id that a
    document reaches by links, its own included. Null, empty and blank texts have
    no shingles and link with nothing. Rows that repeat an id are returned as
    often; a null id keeps a null component.
    """
    docs = id_and_text(docs)
    digests = stored(set_digests(docs), "shingle-sets")
    firsts = digests.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    parts = link_sets(docs.where("doc_id is not null"), digests.where("doc_id is not null"))
    found = (firsts.join(parts.withColumnRenamed("id", "first"), "first", "left")
             .select("digest", F.coalesce("component", "first").alias("component")))
    # An empty set must not meet other empty sets: it has no entry in ``found``.
    return (digests.join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of near copies, the one with the smallest id; columns unchanged.

    Rows without an id stay.
    """
    dropped = (near_copy_components(docs).where("component_id < doc_id").select("doc_id").distinct()
               .withColumnRenamed("doc_id", "dropped_id"))
    kept = docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
    return kept


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all ``documents``."""
    return near_copy_components(table(spark, folder, "documents"))
