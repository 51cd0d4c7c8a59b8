"""Group words with the variants of their spelling that occur less often.

One edit changes a word's letter counts by at most two in all, so near words are
close points. A k-d tree for every word length sorts words into boxes. Each word
then visits the boxes of its own length and the next that an edit can reach, is
compared with the points there, and the order of letters decides.

The upper levels of the trees, grown from a sample, deal words out to tasks;
each task grows the lower levels of its own box.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators.components import stored
from cellpulse.llm.texts import arrow_of, id_and_text, map_columns, table, to_batch

#: Letters and occurrences that a word needs.
LETTERS, OCCURRENCES = 5, 3
#: How much more often than a word its form occurs.
FACTOR = 2
#: In one of so many documents a given word is written with a letter missing.
SLIP = 97
#: Words in a task's box, in a box at the bottom of a tree, and sampled at most to place the upper boxes.
BOX, BOTTOM, SAMPLE = 8_000, 24, 100_000
#: Words counted in a task before the counts are passed on.
COUNTED = 400_000
#: Letters looked at in one step.
AT_ONCE = 1 << 22
#: Letters other than a to z share the last places of a vector, which never moves near words apart.
PLACES = 32
PLACE = np.array([b - 97 if 97 <= b <= 122 else 26 + b % 6 for b in range(256)])
#: a to z and the letters from U+00C0 to U+00FF stay, A to Z become lower case, all else separates words.
KEPT = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Which count an edit may raise or lower, unless it is a place of the vector: any, or none.
ANY, NONE = -1, -2
#: What an edit may raise and lower: to replace a letter, to add one, and to change nothing.
REPLACED, ADDED, SAME = (ANY, ANY), (ANY, NONE), (NONE, NONE)


def written_words(doc_id: int | None, text: str) -> Iterator[tuple[bytes, int]]:
    """Words of a text in Latin-1 with their counts, some with the letter that slipped away removed.

    Which words lose a letter depends on the checksum of ``doc_id:word``; a null id counts as empty.
    """
    start = zlib.crc32(b":" if doc_id is None else b"%d:" % doc_id)
    for word, n in Counter(text.encode("latin-1", "replace").translate(KEPT).split()).items():
        mixed = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if not mixed % SLIP:
            at = mixed % len(word)
            word = word[:at] + word[at + 1:]
        if len(word) >= LETTERS:
            yield word, n


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words that occur often enough."""
    schema = "word string, n long"
    arrow = arrow_of(docs.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[bytes, int] = defaultdict(int)

        def passed_on() -> pa.RecordBatch:
            rows = [(word.decode("latin-1"), n) for word, n in counts.items()]
            counts.clear()
            return to_batch(rows, arrow)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                for word, n in written_words(doc_id.as_py(), text.as_py()):
                    counts[word] += n
                if len(counts) >= COUNTED:
                    yield passed_on()
        if counts:
            yield passed_on()

    return (id_and_text(docs).mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= OCCURRENCES))


def letters_of(words: list[str], length: int) -> np.ndarray:
    """One row of letters, as bytes, per word of ``length``."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    counts = np.zeros((len(letters), PLACES), np.int32)
    step = max(1, AT_ONCE // letters.shape[1])
    for at in range(0, len(letters), step):
        part = PLACE[letters[at:at + step]]
        flat = part + np.arange(len(part))[:, None] * PLACES
        counts[at:at + step] = np.bincount(flat.ravel(), minlength=len(part) * PLACES).reshape(-1, PLACES)
    return counts


class Boxes:
    """A k-d tree over points, cut until a box holds at most ``size`` of them or equal ones."""

    def __init__(self, points: np.ndarray, size: float):
        self.members: list[np.ndarray] = []
        self.root = self.cut(points, np.arange(len(points)), size)

    def cut(self, points: np.ndarray, rows: np.ndarray, size: float) -> tuple | int:
        own = points[rows]
        if len(rows) > size:
            place = int(own.var(axis=0).argmax())
            values = own[:, place]
            limit = min(int(np.median(values)), int(values.max()) - 1)
            lower = values <= limit
            if lower.any() and not lower.all():
                return (place, limit, self.cut(points, rows[lower], size), self.cut(points, rows[~lower], size))
        self.members.append(rows)
        return len(self.members) - 1

    def reached(self, points: np.ndarray, edit: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
        """Boxes, by number, each with the rows of ``points`` from which an edit may lead there."""
        n = len(points)
        open_parts = [(self.root, np.arange(n), np.full(n, edit[0]), np.full(n, edit[1]))]
        while open_parts:
            node, rows, up, down = open_parts.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            place, limit, lower, upper = node
            values = points[rows, place]
            inside = values <= limit
            rises = (values == limit) & ((up == ANY) | (up == place))
            falls = (values == limit + 1) & ((down == ANY) | (down == place))
            for child, go, raised, lowered in ((upper, ~inside | rises, np.where(inside, place, up), down),
                                               (lower, inside | falls, up, np.where(inside, down, place))):
                open_parts.append((child, rows[go], raised[go], lowered[go]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter or, if ``long`` has one more, by that one."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    none = np.ones((len(short), 1), bool)
    before = np.hstack([none, np.logical_and.accumulate(short == long[:, :-1], axis=1)])
    after = np.hstack([np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1)[:, ::-1], none])
    return (before & after).any(axis=1)


class NearWords:
    """Tallies of the near words found among the words of one box and its visitors."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.words, self.counts = words, counts
        self.pairs: list[np.ndarray] = []

    def add(self, one: np.ndarray, other: np.ndarray, near: np.ndarray) -> None:
        self.pairs += [np.stack([one[near], other[near]]), np.stack([other[near], one[near]])]

    def rows(self) -> pa.Table | None:
        """Per word with near words: their number, and the most frequent one, the first in order on ties."""
        word, other = np.hstack(self.pairs) if self.pairs else np.zeros((2, 0), np.int64)
        rank = np.empty(len(self.words), np.int64)
        rank[sorted(range(len(self.words)), key=self.words.__getitem__)] = np.arange(len(self.words))
        order = np.lexsort([rank[other], -self.counts[other], word])
        word, other = word[order], other[order]
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
        return pa.table({"word": pa.array([self.words[w] for w in word[first]], pa.string()),
                         "n_near": np.diff(np.r_[first, len(word)]),
                         "near": pa.array([self.words[o] for o in other[first]], pa.string()),
                         "near_n": self.counts[other[first]]})


def search_box(rows: pa.Table) -> pa.Table:
    """Near words among the words of a box, and between these and its visitors.

    ``role`` tells the words that live here (0) from visitors of equal length (1)
    and from those with one letter less (2).
    """
    rows = rows.select(["word", "n", "role"]).sort_by("role")
    words, role = rows["word"].to_pylist(), rows["role"].to_numpy()
    found = NearWords(words, rows["n"].to_numpy())
    own = int((role == 0).sum())
    if own:
        length = len(words[0])
        letters = letters_of(words[:own], length)
        points = letter_counts(letters)
        boxes = Boxes(points, BOTTOM)
        for kind, edit in ((0, REPLACED), (1, REPLACED), (2, ADDED)):
            first, last = np.searchsorted(role, [kind, kind + 1])
            if first == last:
                continue
            asking = letters_of(words[first:last], length - (kind == 2))
            counts = letter_counts(asking)
            one, other, waiting = [], [], 0

            def compared() -> None:
                a, b = np.concatenate(one), np.concatenate(other)
                found.add(a + first, b, one_edit(asking[a], letters[b]))
                one.clear()
                other.clear()

            for box, visitors in boxes.reached(counts, edit):
                members = boxes.members[box]
                apart = np.abs(counts[visitors][:, None] - points[members]).sum(axis=2, dtype=np.int32)
                a, b = np.nonzero(apart <= 2)
                a, b = visitors[a], members[b]
                if kind == 0:
                    a, b = a[a < b], b[a < b]
                one.append(a)
                other.append(b)
                waiting += len(a) * length
                if waiting > AT_ONCE:
                    compared()
                    waiting = 0
            if one:
                compared()
    return found.rows()


def upper_boxes(words: DataFrame) -> dict[int, Boxes]:
    """For each length with many words the boxes that these are dealt to, placed by a sample.

    The sample holds at most about ``SAMPLE`` words, so beyond ``SAMPLE * BOX``
    words boxes grow.
    """
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BOX)
    many = {r["length"]: r["n"] for r in lengths.collect()}
    total = sum(many.values())
    if not total:
        return {}
    share = min(1.0, SAMPLE / total)
    picked = (F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))) & F.length("word").isin(list(many))
    sampled = defaultdict(list)
    for row in words.where(picked).select("word").collect():
        sampled[len(row["word"])].append(row["word"])
    trees = {length: Boxes(letter_counts(letters_of(some, length)), max(1, BOX * share)) for length, some in sampled.items()}
    for tree in trees.values():
        tree.members.clear()
    return trees


def dealt(words: DataFrame) -> DataFrame:
    """``words`` with the boxes where they live or that they visit: ``length``, ``box``, ``role``."""
    trees = upper_boxes(words)

    def boxes(points: np.ndarray, length: int, edit: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
        return trees[length].reached(points, edit) if length in trees else iter([(0, np.arange(len(points)))])

    def rows(texts: list, counts: list) -> Iterator[tuple]:
        by_length = defaultdict(list)
        for k, word in enumerate(texts):
            by_length[len(word)].append(k)
        for length, own in by_length.items():
            points = letter_counts(letters_of([texts[k] for k in own], length))
            home = np.zeros(len(own), np.int64)
            for box, here in boxes(points, length, SAME):
                home[here] = box
                yield from ((texts[own[k]], counts[own[k]], length, box, 0) for k in here)
            # Of two words in different boxes the one in the lower box visits the other.
            for box, here in boxes(points, length, REPLACED):
                yield from ((texts[own[k]], counts[own[k]], length, box, 1) for k in here if home[k] < box)
            for box, here in boxes(points, length + 1, ADDED):
                yield from ((texts[own[k]], counts[own[k]], length + 1, box, 2) for k in here)

    return map_columns(words.select("word", "n"), "word string, n long, length int, box int, role int", rows)


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached by following ``forms`` (``word``, ``form``).

    Every step looks up where the words pointed to point themselves, which
    doubles the distance covered. Forms grow more frequent along the way, so a
    few steps suffice.
    """
    known = forms.toDF("word", "root")
    while True:
        onward = known.toDF("root", "next")
        known = stored(known.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if known.where("moved").isEmpty():
            return known.select("word", "root")
        known = known.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with the form that it is a variant of.

    Words are runs of the letters a to z, A to Z (in lower case) and U+00C0 to
    U+00FF, at least ``LETTERS`` long with ``OCCURRENCES`` occurrences; one in
    ``SLIP`` pairs of document and word is read with a letter missing. Near words
    differ by one letter added, removed or replaced. Returns ``word``, ``form`` (the most
    frequent near word, the first in code-point order on ties, if it occurs at
    least twice as often, else null), ``root`` (the last form of forms), ``n``,
    ``n_near`` and ``form_n``. Null and empty texts have no words; repeated rows
    count again; an empty table gives an empty result.
    """
    words = stored(word_counts(docs), "words")
    near = (dealt(words).groupBy("length", "box")
            .applyInArrow(search_box, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")))
    formed = F.coalesce(-F.col("best.order") >= FACTOR * F.col("n"), F.lit(False))
    found = stored(words.join(near, "word", "left")
                   .select("word", F.when(formed, F.col("best.near")).alias("form"), "n",
                           F.coalesce("n_near", F.lit(0)).alias("n_near"),
                           F.when(formed, -F.col("best.order")).alias("form_n")), "near-words")
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all ``documents``."""
    return spelling_variants(table(spark, folder, "documents"))
