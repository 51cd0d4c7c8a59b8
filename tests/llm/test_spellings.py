"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cellpulse.llm import spellings

SCHEMA = "doc_id long, text string, word string, n int"


def near(a, b):
    """Whether one letter replaced, added or removed turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = [n, len(others), counts.get(forms[word])]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, *out[word])
    return out


def made_up_rows():
    """Invented words with misspelt copies, separators of several kinds and odd rows."""
    rng = random.Random(6)
    stems = ["".join(rng.choice("abcdeéÀÿß") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.randint(3, 40)
        for _ in range(6):
            at, letter = rng.randrange(len(stem)), rng.choice("abcde")
            words += [rng.choice([stem[:at] + letter + stem[at + 1:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:]])] * 3
    rng.shuffle(words)
    rows = [(i, rng.choice([" ", ", ", "\n", "–", "×1", "日"]).join(words[i::40]).replace("a", rng.choice("aA"))) for i in range(40)]
    return rows + [(50, None), (51, ""), (52, "1 2 3"), (53, ("x" * 3000 + " ") * 3 + ("x" * 3001 + " ") * 9), rows[0]]


@pytest.mark.parametrize("box", [8_000, 30])
def test_variants_equal_all_pairs(spark, monkeypatch, box):
    monkeypatch.setattr(spellings, "BOX", box)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], SCHEMA)
    found = spellings.spelling_variants(docs).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain_variants(rows)
    assert len(found) == len({r.word for r in found}) > 100


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spellings.spelling_variants(spark.createDataFrame([(None, None, None, 1)], SCHEMA)).count() == 0


def test_boxes_reach_all_edits():
    rng = np.random.default_rng(2)
    words = rng.integers(97, 102, (400, 6), np.uint8)
    points = spellings.letter_counts(words)
    boxes = spellings.Boxes(points, 10)
    home = np.zeros(len(words), int)
    for box, rows in boxes.reached(points, spellings.SAME):
        home[rows] = box
    assert all((home[rows] == box).all() for box, rows in enumerate(boxes.members))
    visits = {(int(row), box) for box, rows in boxes.reached(points, spellings.REPLACED) for row in rows}
    for a in range(len(words)):
        for b in np.flatnonzero((words != words[a]).sum(axis=1) == 1):
            assert (a, home[b]) in visits
