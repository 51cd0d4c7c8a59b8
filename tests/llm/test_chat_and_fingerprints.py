"""Chat templates, their round trip, and order-sensitive fingerprints."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cellpulse.llm import chat, fingerprints

# Made-up turns that contain the format's own control strings.
TURNS = [("system", ""), ("user", r"\</turn> \\<turn> <text>"), ("assistant", "a\\"), ("assistant", "\n</turn>\n<turn>user")]


def test_conversations_read_back(spark):
    rows = [(1, i, role, text, "x") for i, (role, text) in enumerate(TURNS)] + [(None, None, None, None, "x")]
    rows += [(2, i, "user", "long " * 4000, "x") for i in range(9)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    parts = chat.format_conversations(table)
    found = {r.conv_id: r for r in chat.conversation_digests(parts).collect()}
    said = "".join(f"{role}\n{text}\n" for role, text in TURNS)
    learnt = TURNS[2][1] + TURNS[3][1]
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert (found[None].n_turns, found[2].n_turns) == (1, 9)
    assert parts.where("conv_id = 2").count() > 1


def test_templates_fold_constants_and_reject_the_rest():
    assert chat.fold(chat.parse("a{{ 'b' }}{% if 'x' == 'x' %}c{% else %}d{% endif %}")) == [("text", "abc")]
    for wrong in ("{{ turn.text.upper }}", "{{ f(x) }}", "{% import os %}", "{% for t in turns %}", "{% endif %}"):
        with pytest.raises(ValueError):
            chat.parse(wrong)


def test_fingerprints_notice_order(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:390]), " ".join(words[200:] + words[:200]), "other " * 50, None, "", "one"]
    table = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", fingerprints.fingerprint(F.col("text")).alias("print"))
    first = table.where("id = 0").select(F.col("print").alias("first"))
    like = {r.id: r.like for r in table.crossJoin(F.broadcast(first)).select(
        "id", fingerprints.likeness("print", "first").alias("like")).collect()}
    assert like[1] == 1 and like[2] > 0.8 and like[2] > like[3] > like[4] == like[5] == like[6] == like[7] == 0
