"""SentencePiece encoding that knows which bytes of a text each piece stands for.

The model's own normalisation is done here: its compiled character map, a
double-array trie, gives for every position the longest prefix with a
replacement, and each normalised byte remembers where its source begins. The
library then splits the normalised text into pieces, and the ends of the pieces
are carried back to the source.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cellpulse.llm.byte_bpe import field
from cellpulse.llm.texts import id_and_text, map_columns, table, tokenizer_path

#: What stands for a space inside pieces.
SPACE = "▁"
#: Numbers of the fields read from a model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3


def message_fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol-buffer message's fields; numbers of fixed width stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, raw[at:at + size]
            at += size


class CharacterMap:
    """Replacements by longest prefix, read from a compiled map.

    The map is the byte length of a double-array trie, the trie's 32-bit units,
    and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        # Between ASCII characters only these can begin a match, so others are passed over.
        starts = "".join(re.escape(chr(b)) for b in range(128) if self.units and self.starts_ascii(b))
        self.candidate = re.compile(f"[{starts}]|[^\\x00-\\x7f]|[\\x00-\\x7f](?=[^\\x00-\\x7f])" if starts
                                    else "[^\\x00-\\x7f]|[\\x00-\\x7f](?=[^\\x00-\\x7f])")

    def child(self, node: int, byte: int) -> int | None:
        """The node below ``node`` for ``byte``; nodes are places of their children's block."""
        at = node ^ byte
        unit = self.units[at] if at < len(self.units) else 0
        return at if unit & 0x800000FF == byte else None

    def below(self, at: int) -> int:
        unit = self.units[at]
        return at ^ (unit >> 10 << ((unit & 1 << 9) >> 6))

    def ends(self, at: int) -> bool:
        return bool(self.units[at] >> 8 & 1)

    def starts_ascii(self, byte: int) -> bool:
        """Whether a key of ASCII characters alone begins with ``byte``."""
        at = self.child(self.below(0), byte)
        return at is not None and (self.ends(at) or any(
            self.child(self.below(at), after) is not None for after in range(1, 128)))

    def longest(self, raw: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest key at ``start``."""
        found, node = None, self.below(0)
        for end in range(start, len(raw)):
            at = self.child(node, raw[end])
            if at is None:
                break
            node = self.below(at)
            if self.ends(at):
                found = end + 1, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        end, value = found
        return end, self.replacements[value:self.replacements.index(0, value)]

    def apply(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text in UTF-8 and, for each of its bytes, the place of its source."""
        raw = text.encode()
        # Where each character begins in the bytes.
        places = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80) if not text.isascii() else None
        out, source, done = [], [], 0
        for match in self.candidate.finditer(text):
            at = match.start() if places is None else int(places[match.start()])
            found = self.longest(raw, at) if at >= done else None
            if found:
                end, new = found
                out += [raw[done:at], new]
                source += [np.arange(done, at), np.full(len(new), at)]
                done = end
        return b"".join([*out, raw[done:]]), np.concatenate([*source, np.arange(done, len(raw))]).astype(np.int64)


class PieceModel:
    """Encoder and decoder of one SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        parts: dict[int, list[bytes]] = {PIECES: [], TRAINER: [], NORMALIZER: []}
        for number, value in message_fields(model):
            parts.setdefault(number, []).append(value)
        rules = dict(message_fields(b"".join(parts[NORMALIZER])))
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.dummy_prefix, self.single_spaces, self.escape = (bool(rules.get(n, 1)) for n in (3, 4, 5))
        trainer = dict(message_fields(b"".join(parts[TRAINER])))
        if not trainer.get(35) or trainer.get(24):
            raise ValueError("the model must have byte fallback and put spaces before words")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # The last value of a field counts: this turns the library's own normalisation off.
        off = field(1, "identity") + field(2, b"") + field(3, 0) + field(4, 0) + field(5, 0)
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=model + field(NORMALIZER, off))
        pieces = [self.library.id_to_piece(i) for i in range(len(self.library))]
        self.sizes = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        # Parts of a text are independent where no piece reaches from one into the next.
        longer = [p for p in pieces if len(p) > 1]
        if not self.escape or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in longer):
            self.part = re.compile(".+", re.DOTALL)
        elif any("\n" in p for p in longer):
            self.part = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.part = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")

    def normalized(self, text: str) -> tuple[str, np.ndarray]:
        """The text as pieces spell it, and where the source of each of its bytes begins, and of its end."""
        if not text:
            return "", np.zeros(1, np.int64)
        raw, source = self.map.apply(text) if self.map else (text.encode(), np.arange(len(text.encode())))
        if self.single_spaces:
            space = np.frombuffer(raw, np.uint8) == 32
            kept = ~(space & np.r_[True, space[:-1]])
            raw, source = np.frombuffer(raw, np.uint8)[kept].tobytes(), source[kept]
            if not raw:
                return "", np.zeros(1, np.int64)
        if self.dummy_prefix:
            raw, source = b" " + raw, np.concatenate([source[:1], source])
        mark = SPACE.encode() if self.escape else b" "
        source = np.repeat(source, np.where(np.frombuffer(raw, np.uint8) == 32, len(mark), 1))
        raw, end = raw.replace(b" ", mark), len(text.encode())
        while self.single_spaces and raw.endswith(mark):
            raw, end = raw[:-len(mark)], int(source[len(raw) - len(mark)])
        return raw.decode(), np.append(source[:len(raw)], end)

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, without begin and end, and one more bounds: piece k stands for the
        text's bytes from bound k to bound k + 1. Bounds leave no gaps; where one source character
        became several pieces, the last of them gets it."""
        normal = [self.normalized(text) for text in texts]
        cut = [self.part.findall(text) for text, _ in normal]
        # Each distinct part is split once; the ids of all occurrences are then copied in one go.
        known = {part: k for k, part in enumerate(dict.fromkeys(chain.from_iterable(cut)))}
        split = self.splitter.encode(list(known), num_threads=1)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.fromiter(chain.from_iterable(split), "<u4", int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        for parts, (_, source) in zip(cut, normal):
            used = np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))
            ends = np.cumsum(sizes[used])
            n = int(ends[-1]) if len(ends) else 0
            ids = flat[np.repeat(starts[used] - ends + sizes[used], sizes[used]) + np.arange(n)]
            bounds = np.zeros(n + 1, np.int64)
            np.cumsum(self.sizes[ids], out=bounds[1:])
            yield ids, source[bounds]

    def with_ends(self, ids: np.ndarray) -> np.ndarray:
        return np.r_[self.library.bos_id(), ids, self.library.eos_id()].astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@functools.lru_cache(maxsize=2)
def load(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode(docs: DataFrame, model: str, folder: str | None = None) -> DataFrame:
    """Pieces of each whole text: ``doc_id``, ``ids`` and ``bounds``.

    ``ids`` leave out the begin and end ids. Piece k stands for bytes
    ``bounds[k]`` to ``bounds[k + 1]`` of the text in UTF-8. ``model`` names a
    file in ``folder`` (default: TOKENIZER_DIR where tasks run). Null and empty
    texts have no ids; repeated rows each get their own.
    """
    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, (ids, bounds) in zip(doc_ids, load(tokenizer_path(model, folder)).encode(texts)):
            yield doc_id, ids, bounds

    return map_columns(id_and_text(docs), "doc_id long, ids array<int>, bounds array<long>", rows)


def encode_digests(docs: DataFrame, model: str, folder: str | None = None) -> DataFrame:
    """What ``encode`` gives, with begin and end ids, and what it decodes to, as counts and SHA-256 digests.

    ``n_source_bytes`` says how much of the text the pieces stand for.
    """
    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        pieces = load(tokenizer_path(model, folder))
        for doc_id, (ids, bounds) in zip(doc_ids, pieces.encode(texts)):
            whole = pieces.with_ends(ids)
            yield (doc_id, len(whole), hashlib.sha256(whole.tobytes()).hexdigest(),
                   hashlib.sha256(pieces.decode(whole).encode()).hexdigest(), int(bounds[-1] - bounds[0]))

    return map_columns(id_and_text(docs), "doc_id long, n_tokens long, ids_sha256 string, "
                       "decoded_sha256 string, n_source_bytes long", rows)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` encoded with the 32,000-piece vocabulary and decoded again."""
    return encode_digests(table(spark, folder, "documents"), "piece_bpe_32k.model")
