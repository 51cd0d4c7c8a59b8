"""Byte-level BPE through a sentencepiece model written from the vocabulary.

A rank file lists byte strings in merge order. Mapping each byte to a printable
character turns them into sentencepiece BPE pieces; a piece's score is its
negative rank, so sentencepiece merges in the same order, and normalisation is
the identity. Texts are split into pre-tokens first, as the vocabulary expects.
"""

from __future__ import annotations

import base64
import functools
import gc
import hashlib
import struct
from collections.abc import Iterator

import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm.texts import Memory, id_and_text, map_columns, table, tokenizer_path

#: How the rank files' vocabularies split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A printable character for every byte value.
BYTE_CHARS = [chr(0x100 + b) for b in range(256)]


def field(number: int, value: bytes | int | float | str) -> bytes:
    """A protocol-buffer field: text or bytes, a float, or a non-negative integer."""
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def piece_text(token: bytes) -> str:
    return "".join([BYTE_CHARS[b] for b in token])


def serialized_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece model whose piece ``i`` is ``tokens[i]``, merged in list order."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [field(1, field(1, piece_text(t)) + field(2, float(-rank)) + field(3, normal))
              for rank, t in enumerate(tokens)]
    pieces.append(field(1, field(1, "<unk>") + field(2, 0.0) + field(3, unknown)))
    trainer = field(3, bpe) + field(4, len(pieces)) + field(40, len(tokens))
    identity = field(1, "identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(pieces) + field(2, trainer) + field(3, identity)


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = sorted(ranks, key=ranks.get)
        self.ranks = ranks
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(self.tokens))
        self.split = regex.compile(PATTERN)
        self.by_id = {b"%d" % i: token for i, token in enumerate(self.tokens)}
        self.words = Memory()

    def listed(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its ids as decimals joined by commas.

        A space between two other characters always begins a pre-token, so
        words can be looked up one by one. Texts with runs of spaces are cut
        only where a space stands alone.
        """
        cut = [regex.split(r"(?<! ) (?! )", t) if "  " in t else t.split(" ") for t in texts]
        cut = [[first, *[" " + w for w in rest]] for first, *rest in cut]
        gc.disable()  # many short lists at once, none in a cycle
        known = self.words.recall(set().union(*cut), self.learn)
        gc.enable()
        for words in cut:
            yield b",".join(filter(None, map(known.__getitem__, words)))

    def learn(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word, its pre-tokens encoded separately."""
        split = [self.split.findall(word) for word in words]
        new = list(set().union(*split))
        ids = self.pieces.encode([piece_text(part.encode()) for part in new], num_threads=1)
        parts = {}
        for part, found in zip(new, ids):
            whole = self.ranks.get(part.encode())
            parts[part] = b",".join([b"%d" % i for i in (found if whole is None else [whole])])
        return (b",".join([parts[part] for part in own]) for own in split)

    def decode(self, listed: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, listed.split(b","))) if listed else b""


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids``, decimals joined by commas.

    ``vocabulary`` names a rank file in ``folder`` (default: TOKENIZER_DIR where
    tasks run). Null and empty texts have no ids.
    """
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        bpe = load(tokenizer_path(vocabulary, folder))
        for doc_id, listed in zip(ids, bpe.listed(texts)):
            yield doc_id, listed.decode()

    return map_columns(id_and_text(docs), "doc_id long, ids string", rows)


def encode_digests(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """What ``encode`` gives and its ids decode to, as counts and SHA-256 digests."""
    def rows(ids: list, texts: list) -> Iterator[tuple]:
        bpe = load(tokenizer_path(vocabulary, folder))
        for doc_id, listed in zip(ids, bpe.listed(texts)):
            yield (doc_id, listed.count(b",") + 1 if listed else 0, hashlib.sha256(listed).hexdigest(),
                   hashlib.sha256(bpe.decode(listed)).hexdigest())

    return map_columns(id_and_text(docs), "doc_id long, n_tokens long, ids_sha256 string, "
                       "decoded_sha256 string", rows)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` encoded with the multilingual byte vocabulary and decoded again."""
    return encode_digests(table(spark, folder, "documents"), "byte_bpe_multi_50k.tiktoken")
