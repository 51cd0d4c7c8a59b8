"""Pack tokenised documents into as few fixed-length sequences as possible.

Which documents share a sequence depends on their lengths alone, and a sequence
of 4096 tokens knows only 4096 lengths. So the lengths are counted in Spark,
sequences are planned on these counts, a whole batch of equal sequences at a
time, and every piece finds its place by its rank among pieces of its length.

A plan starts each sequence with the longest piece left and completes it by
branch and bound: fillings are tried from the longest fitting piece down, a
branch that cannot waste less than the best filling so far is cut, and a filling
that leaves no waste ends the search.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellpulse.operators.components import stored
from cellpulse.llm.texts import ENTRIES, LONG, Memory, id_and_text, map_columns, table, tokenizer_path

#: Tokens in a sequence.
LENGTH = 4096
#: The id that ends every document.
END = 1
#: Fillings looked at for one sequence before the reachable sums are worked out instead.
SEARCH = 3_000
#: Pieces of one length are dealt over so many parts at least, and one more for so many pieces in all.
SLICES, SLICE_PIECES = 64, 1_000_000

#: Characters that lower-casing and composition treat one by one.
PLAIN = re.compile(r"[!-~À-ÿ]*")
#: The vocabulary's split pattern, for plain characters.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokens(Memory):
    """Ids by a vocabulary that never joins words, as little-endian 32-bit numbers.

    Maps words in UTF-8 to their ids.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.letters = byte_letters()
        self.packed = [as_bytes([i]) for i in range(self.tokenizer.get_vocab_size())]
        self.parts: dict[str, bytes] = {}

    def clear(self) -> None:
        super().clear()
        self.parts = {}

    def start_anew(self) -> None:
        # New words are mostly put together from known parts, which outlive a full memory of words.
        parts = self.parts if Memory.latest is self else {}
        super().start_anew()
        self.parts = parts

    def ids(self, text: str) -> bytes:
        # Bytes split at ASCII white space only; no token and no composed character spans it.
        return b"".join(map(self.__getitem__, text.encode().split()))

    def __missing__(self, raw: bytes) -> bytes:
        # Most new words are ASCII letters, at most with one other character at the end: their parts need no search.
        if raw.isalpha():
            found = self.part(raw.lower().decode())
        elif raw[:-1].isalpha() and 32 < raw[-1] < 127:
            found = self.part(raw[:-1].lower().decode()) + self.part(chr(raw[-1]))
        else:
            found = self.searched(raw.decode())
        self.keep(raw, found)
        return found

    def searched(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):
            return b"".join(map(self.part, PARTS.findall(word.lower())))
        return as_bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            letters = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
            found = b"".join([self.packed[t.id] for t in self.tokenizer.model.tokenize(letters)])
            if len(part) <= LONG:
                if len(self.parts) >= ENTRIES:
                    self.parts.clear()
                self.parts[part] = found
        return found


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def load(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, vocabulary: str, folder: str | None = None,
                 length: int = LENGTH) -> DataFrame:
    """Each document's ids and the end id, cut only where they exceed ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (binary, little-endian unsigned 32-bit). A null or empty text is
    a piece of one id; repeated rows give repeated pieces.
    """
    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        tokens = load(tokenizer_path(vocabulary, folder))
        for doc_id, text in zip(doc_ids, texts):
            ids = tokens.ids(text) + as_bytes([END])
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at:at + 4 * length]
                yield doc_id, piece, at // 4, len(part) // 4, part

    return map_columns(id_and_text(docs), "doc_id long, piece int, start long, length long, ids binary", rows)


def complete(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """Pieces that fill ``room`` with the least waste; ``sizes`` descend.

    Fillings are built longest piece first. A branch is cut once all pieces it
    may still use together cannot beat the best filling. If that takes too many
    steps, the sums that pieces can reach tell the best filling directly.
    """
    after = list(itertools.accumulate((size * left[size] for size in reversed(sizes)), initial=0))[::-1]
    best: list[int] = []
    best_sum = looked = 0
    stack = [(0, 0, [])]
    while stack and best_sum < room:
        if looked == SEARCH:
            return fullest(room, sizes, left)
        looked += 1
        at, total, chosen = stack.pop()
        if total > best_sum:
            best, best_sum = chosen, total
        rest = room - total
        # The first size that fits dominates smaller ones unless it leaves waste, so those wait on the stack.
        while at < len(sizes) and (sizes[at] > rest or left[sizes[at]] <= chosen.count(sizes[at])):
            at += 1
        if at < len(sizes) and total + min(rest, after[at]) > best_sum:
            size = sizes[at]
            exact = rest if left.get(rest, 0) > chosen.count(rest) else None
            if exact:
                return [*chosen, exact]
            stack.append((at + 1, total, chosen))
            stack.append((at, total + size, [*chosen, size]))
    return best


def fullest(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """The filling of ``room`` with the least waste, by the sums that can be reached.

    Bit n of a number says whether pieces can add up to n. Equal pieces come in
    bundles of 1, 2, 4, ..., so each number of them can be had.
    """
    whole = (1 << room + 1) - 1
    reached, bundles = [1], []
    for size in sizes:
        n, bundle = min(left[size], room // size), 1
        while n:
            bundle = min(bundle, n)
            bundles.append((size, bundle))
            reached.append(reached[-1] | reached[-1] << size * bundle & whole)
            n, bundle = n - bundle, 2 * bundle
    total, chosen = reached[-1].bit_length() - 1, []
    for (size, bundle), before in zip(reversed(bundles), reversed(reached[:-1])):
        if not before >> total & 1:
            chosen += [size] * bundle
            total -= size * bundle
    return chosen


def plan(counts: dict[int, int], length: int = LENGTH) -> pd.DataFrame:
    """Places for ``counts[size]`` pieces of each size.

    A row covers the pieces of ``size`` with ranks from ``rank`` on: they go to
    sequences ``sequence``, ``sequence + 1``, ... for ``repeat`` sequences, and
    then to the next ``offset`` in them. The number of rows depends on the
    number of different sizes, not on that of pieces.
    """
    left = {size: n for size, n in counts.items() if n}
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    while left:
        sizes = sorted(left, reverse=True)
        first = sizes[0]
        left[first] -= 1
        fill = Counter([first, *complete(length - first, sizes, left)])
        left[first] += 1
        repeat = min(left[size] // n for size, n in fill.items())
        offset = 0
        for size, n in fill.items():
            rows.append((size, used[size], sequence, repeat, offset))
            used[size] += n * repeat
            offset += n * size
            left[size] -= n * repeat
            if not left[size]:
                del left[size]
        sequence += repeat
    return pd.DataFrame(rows, columns=["size", "rank", "sequence", "repeat", "offset"], dtype="int64")


def ranked(pieces: DataFrame, slices: int = SLICES) -> DataFrame:
    """``pieces`` with ``rank``, from 0 among those of equal length.

    A length may be that of much of the table, so its pieces are dealt over
    slices, ranked there, and shifted by the sizes of the slices before.
    """
    dealt = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = dealt.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # A row per length and slice, far fewer than pieces.
    shifts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    own = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    return (dealt.withColumn("nth", F.row_number().over(own)).join(shifts, ["length", "slice"])
            .withColumn("rank", F.col("shift") + F.col("nth") - 1).drop("slice", "nth", "shift"))


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and others) with ``sequence_id`` and ``offset``.

    ``pieces`` is read twice, so it should be a stored table. Sequences hold at
    most ``length`` tokens and have no gaps. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = plan(counts, length).sort_values(["size", "rank"])
    keys = (places["size"].to_numpy() << 44) + places["rank"].to_numpy()
    starts, repeats, firsts, offsets = (places[c].to_numpy() for c in ("rank", "repeat", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (size.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        nth = rank.to_numpy() - starts[at]
        return pd.DataFrame({"sequence_id": firsts[at] + nth % repeats[at],
                             "offset": offsets[at] + nth // repeats[at] * size.to_numpy()})

    slices = max(SLICES, sum(counts.values()) // SLICE_PIECES)
    return (ranked(pieces, slices).withColumn("place", place("length", "rank"))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", folder: str | None = None,
                   length: int = LENGTH) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its ids and its place.

    ``ids`` are little-endian unsigned 32-bit numbers; a sequence is its pieces'
    ids in the order of ``offset``. Texts are tokenised once; the pieces are
    stored as a table in the session's shared working folder.
    """
    return pack(stored(token_pieces(docs, vocabulary, folder, length), "token-pieces"), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens, each piece's ids as a checksum."""
    return (pack_documents(table(spark, folder, "documents"))
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))
