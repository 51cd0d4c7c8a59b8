"""Piece encoding against the sentencepiece library, with and without a compiled character map."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from cellpulse.llm import sentence_pieces
from cellpulse.llm.byte_bpe import field

# Composed and decomposed letters, half-width forms, ligatures, controls and the space mark itself.
SIGNS = ["a", "e", " ", "  ", "é", "é", "ｱﾊﾟ", "①", "　", "\t", "\n", "日", "▁", "ﬁ", "​", "İ", "각", "ẛ̣", "ﷺ", "1", "<s>", "\0"]


@pytest.fixture(scope="module")
def model_bytes():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def made_up_texts():
    rng = random.Random(4)
    return ["".join(rng.choices(SIGNS, k=rng.randint(0, 14))) for _ in range(1500)]


@pytest.mark.parametrize("rule", [None, "nfkc", "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("single_spaces", [0, 1])
def test_ids_and_bounds_equal_the_library(model_bytes, rule, single_spaces):
    if rule:
        compiled = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        rules = [value for number, value in sentence_pieces.message_fields(compiled) if number == 3]
        # Later fields override earlier ones, so the library reads the same rules.
        model_bytes += field(3, rules[0] + field(3, 1))
    model = sentence_pieces.PieceModel(model_bytes + field(3, field(4, single_spaces)))
    texts = made_up_texts()
    for text, (ids, bounds) in zip(texts, model.encode(texts)):
        assert ids.tolist() == model.library.encode(text), text
        assert len(bounds) == len(ids) + 1 and (np.diff(bounds) >= 0).all()
        pieces = model.library.encode(text, return_type="proto").pieces
        for piece, start, end in zip(pieces, bounds, bounds[1:]):
            # The library gives all bytes of an unknown character to the last of its pieces.
            if not model.library.is_byte(piece.id) and start:
                assert (piece.begin, piece.end) == (start, end)


def test_pieces_cover_the_whole_text(model_bytes):
    model = sentence_pieces.PieceModel(model_bytes)
    texts = [*made_up_texts(), "x" * 200_000, "日本" * 50_000]
    for text, (ids, bounds) in zip(texts, model.encode(texts)):
        raw = text.encode()
        assert b"".join(raw[a:b] for a, b in zip(bounds, bounds[1:])) == raw


def test_digests_of_odd_rows(spark):
    texts = {1: None, 2: "", 3: "two  words\n", 4: "é 日本 <s>"}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(3, texts[3], None)],
                                 "doc_id long, text string, ids string")
    found = sentence_pieces.encode_digests(docs, "piece_bpe_32k.model").collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3, 3, 4]
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in found:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids) and row.n_source_bytes == len((texts[row.doc_id] or "").encode())
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert sentence_pieces.encode(docs.where("false"), "piece_bpe_32k.model").count() == 0
    assert [len(r.ids) for r in sentence_pieces.encode(docs.where("doc_id < 3"), "piece_bpe_32k.model").collect()] == [0, 0]
