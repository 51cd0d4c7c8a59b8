"""Search texts for credentials, also for those that only their context gives away.

Strong forms (assignments such as ``password = ...``, access key ids, long hex
strings) are reported wherever they stand. A user name, a random-looking string
or a server address alone says little. Such weak parts become intervals, widened
to the scope in which a configuration usually keeps them together, and are
joined: a random string is reported only along with an identifier or endpoint
in its scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.texts import id_and_text, map_columns, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strong kinds, then weak ones, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "identifier", "random", "endpoint")

IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""",
                        re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+|\bhost["']?\x20*[:=]\x20*["']?[\w.-]{4,}""",
                      re.ASCII)
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Weak parts at most this many characters apart, with no blank line between, belong together.
SCOPE = 200

Span = tuple[int, int, int]


def strong_spans(text: str) -> list[Span]:
    """(start, kind, end) of every strong form; matches of one kind never overlap."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(word: str) -> bool:
    return (any(c.isdigit() for c in word) and any(c.islower() for c in word)
            and any(c.isupper() for c in word))


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts that complete each other within a scope."""
    taken = merged((a, b) for a, _, b in strong)
    randoms = [(m.start(), m.end()) for m in RANDOM.finditer(text) if looks_random(m[0])]
    ends = [(m.start(), m.end()) for m in ENDPOINT.finditer(text)] if randoms else []
    # A long word inside an address or a strong form is no secret of its own.
    randoms = [r for r in randoms if not meets(r, ends) and not meets(r, taken)]
    if not randoms:
        return []
    parts = sorted([(a, 3, b) for a, b in ((m.start(), m.end()) for m in IDENTIFIER.finditer(text))]
                   + [(a, 5, b) for a, b in ends] + [s for s in strong if s[1] == 1])
    breaks = [m.start() for m in re.finditer("\n\n", text)]
    found = set()
    for one, other in within_scope(randoms, parts):
        between = sorted((min(one[1], other[2]), max(one[0], other[0])))
        # No blank line may begin and end between the two.
        at = bisect_left(breaks, between[0])
        if at == len(breaks) or breaks[at] + 2 > between[1]:
            found.add((one[0], 4, one[1]))
            if other[1] != 1:
                found.add(other)
    return sorted(found)


def within_scope(words: list[tuple[int, int]], parts: list[Span]) -> Iterator[tuple[tuple[int, int], Span]]:
    """Words with the parts at most ``SCOPE`` away; both are sorted by start, and words do not overlap.

    A part leaves the open ones once it ends too early for all words to come,
    so a long part does not make others be looked at again.
    """
    open_parts: list[Span] = []
    at = 0
    for word in words:
        while at < len(parts) and parts[at][0] <= word[1] + SCOPE:
            open_parts.append(parts[at])
            at += 1
        open_parts = [part for part in open_parts if part[2] >= word[0] - SCOPE]
        yield from ((word, part) for part in open_parts)


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones united."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def meets(span: tuple[int, int], apart: list[tuple[int, int]]) -> bool:
    """Whether ``span`` overlaps one of ``apart``, which are sorted and do not overlap."""
    at = bisect_left(apart, (span[1],))
    return at > 0 and apart[at - 1][1] > span[0]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Spans of credentials in each whole text, offsets in code points, ends exclusive.

    Returns per row ``doc_id``, the counts ``n_assign``, ``n_access`` and
    ``n_hex``, ``base_spans`` (strong forms) and ``spans`` (all), each as
    ``kind:start:end`` joined by commas, ordered by start. Null and empty texts
    have none; repeated rows each get their own row.
    """
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts):
            strong = strong_spans(text)
            kinds = [s[1] for s in strong]
            every = sorted(strong + linked_spans(text, strong))
            yield (doc_id, kinds.count(0), kinds.count(1), kinds.count(2), listed(strong), listed(every))

    return map_columns(id_and_text(docs), "doc_id long, n_assign long, n_access long, n_hex long, "
                       "base_spans string, spans string", rows)


def mask_credentials(docs: DataFrame, mark: str = "[credential]") -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``.

    All rows and columns stay; a null text stays null; ``n_chars``, if there,
    follows the new text.
    """
    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda text: mask(text, mark), na_action="ignore")

    out = docs.withColumn("text", masked(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mask(text: str, mark: str) -> str:
    strong, out, at = strong_spans(text), [], 0
    for start, end in merged((a, b) for a, _, b in sorted(strong + linked_spans(text, strong))):
        out += [text[at:start], mark]
        at = end
    return "".join([*out, text[at:]])


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all ``documents``, the strong spans as a digest."""
    found = find_credentials(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")
