"""Render conversations for training with a small compiled template language.

A template is text with ``{{ value }}`` and the blocks ``{% for turn in turns %}``,
``{% if a == b %} ... {% else %} ... {% endif %}`` and ``{% generation %}``, which
marks what the model learns to produce. A value is a quoted string or a field
such as ``turn.role``; there are no calls, attributes or assignments, so a
template can read the turns and nothing else. Templates are parsed into a tree,
constant parts are folded, and the rest becomes nested Python closures.

Values are escaped: a backslash goes before any control string inside them, so
that marks of the format can always be told from the same words in a text, and
the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.llm.texts import arrow_of, to_batch

TEMPLATE = ("{% for turn in turns %}<turn>{{ turn.role }}\n<text>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}"
            "{% else %}{{ turn.text }}{% endif %}\n</turn>\n{% endfor %}")
#: Control strings; an escaped one has backslashes before it, a mark of the template never has.
CONTROL = r"<(?:turn|text|/turn)>"
ESCAPE, UNESCAPE = re.compile(rf"\\*{CONTROL}"), re.compile(rf"\\(\\*{CONTROL})")
TURN = re.compile(r"<turn>(.*?)\n<text>(.*?)\n</turn>\n", re.DOTALL)
#: Characters after which a long conversation goes on in a further part.
PART = 1 << 16

#: A piece of output and whether it is to be generated.
Piece = tuple[str, bool]
Render = Callable[[dict, bool], Iterator[Piece]]


def escape(text: str) -> str:
    return ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1", text)


# --- Parsing: text and tags to a tree of tuples ------------------------------

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
VALUE = r"'[^']*'|[a-z_]+(?:\.[a-z_]+)?"


def parse(template: str) -> list[tuple]:
    """The template's tree; raises ValueError where it is malformed."""
    tokens = [t for t in TAGS.split(template) if t]
    tree, end = block(tokens, 0, ())
    if end < len(tokens):
        raise ValueError(f"unexpected {tokens[end]}")
    return tree


def block(tokens: list[str], at: int, stops: tuple[str, ...]) -> tuple[list[tuple], int]:
    """Nodes from ``at`` up to a tag in ``stops`` or the end."""
    nodes: list[tuple] = []
    while at < len(tokens):
        token = tokens[at]
        inner = token[2:-2].strip()
        if token.startswith("{{"):
            nodes.append(("value", operand(inner)))
        elif not token.startswith("{%"):
            nodes.append(("text", token))
        elif inner in stops:
            return nodes, at
        elif loop := re.fullmatch(r"for ([a-z_]+) in ([a-z_]+)", inner):
            body, at = closed(tokens, at + 1, "endfor")
            nodes.append(("for", loop[1], loop[2], body))
        elif test := re.fullmatch(rf"if ({VALUE})\s*(==|!=)\s*({VALUE})", inner):
            yes, at = block(tokens, at + 1, ("else", "endif"))
            no: list[tuple] = []
            if at < len(tokens) and tokens[at][2:-2].strip() == "else":
                no, at = block(tokens, at + 1, ("endif",))
            if at >= len(tokens):
                raise ValueError("if without endif")
            nodes.append(("if", operand(test[1]), test[2] == "==", operand(test[3]), yes, no))
        elif inner == "generation":
            body, at = closed(tokens, at + 1, "endgeneration")
            nodes.append(("generation", body))
        else:
            raise ValueError(f"unknown tag {token}")
        at += 1
    return nodes, at


def closed(tokens: list[str], at: int, end: str) -> tuple[list[tuple], int]:
    body, at = block(tokens, at, (end,))
    if at >= len(tokens):
        raise ValueError(f"missing {end}")
    return body, at


def operand(source: str) -> tuple:
    if not re.fullmatch(VALUE, source):
        raise ValueError(f"not a value: {source}")
    return ("constant", source[1:-1]) if source[0] == "'" else ("field", *source.split("."))


# --- Folding and compiling ---------------------------------------------------

def fold(nodes: list[tuple]) -> list[tuple]:
    """Decide comparisons of constants, turn constant values into text, join neighbouring texts."""
    out: list[tuple] = []
    for node in nodes:
        kind = node[0]
        if kind == "value" and node[1][0] == "constant":
            parts = [("text", escape(node[1][1]))]
        elif kind == "if":
            _, left, equal, right, yes, no = node
            if left[0] == right[0] == "constant":
                parts = fold(yes if (left == right) is equal else no)
            else:
                parts = [("if", left, equal, right, fold(yes), fold(no))]
        elif kind in ("for", "generation"):
            parts = [(*node[:-1], fold(node[-1]))]
        else:
            parts = [node]
        for part in parts:
            if part[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + part[1])
            else:
                out.append(part)
    return out


def compiled(nodes: list[tuple]) -> Render:
    """A function of (variables, whether marked) that yields the pieces of ``nodes``."""
    steps = [compiled_node(n) for n in nodes]

    def run(names: dict, marked: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(names, marked)
    return run


def compiled_node(node: tuple) -> Render:
    kind = node[0]
    if kind == "text":
        return lambda names, marked: iter(((node[1], marked),))
    if kind == "value":
        get = getter(node[1])
        return lambda names, marked: iter(((escape(get(names)), marked),))
    if kind == "generation":
        body = compiled(node[1])
        return lambda names, marked: body(names, True)
    if kind == "if":
        left, equal, right = getter(node[1]), node[2], getter(node[3])
        yes, no = compiled(node[4]), compiled(node[5])
        return lambda names, marked: (yes if (left(names) == right(names)) is equal else no)(names, marked)
    body = compiled(node[3])

    def repeat(names: dict, marked: bool) -> Iterator[Piece]:
        for item in names[node[2]]:
            yield from body({**names, node[1]: item}, marked)
    return repeat


def getter(value: tuple) -> Callable[[dict], str]:
    if value[0] == "constant":
        return lambda names: value[1]
    name, *key = value[1:]
    return (lambda names: names[name][key[0]]) if key else (lambda names: names[name])


def template_function(template: str) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """Compile a template into a function from turns to pieces; turns are taken as they are needed."""
    render = compiled(fold(parse(template)))
    return lambda turns: render({"turns": turns}, False)


# --- Spark jobs --------------------------------------------------------------

def parts_of(pieces: Iterator[Piece], turn_begins: list[bool]) -> Iterator[tuple[str, list[dict]]]:
    """Output text and its marked spans, cut between turns once it is long."""
    text, spans, size = [], [], 0
    for piece, marked in pieces:
        if turn_begins[0] and size >= PART:
            yield "".join(text), spans
            text, spans, size = [], [], 0
        turn_begins[0] = False
        if marked:
            spans.append({"start": size, "end": size + len(piece)})
        text.append(piece)
        size += len(piece)
    yield "".join(text), spans


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render every conversation: ``conv_id``, ``part``, ``formatted`` and ``generation`` spans.

    Turns are taken by ``turn``, then role and text; nulls come first, and a null
    role or text counts as empty. Rows without ``conv_id`` form a conversation of
    their own. The parts of a conversation, in order, make up its output; a part
    holds whole turns and, unless a turn is longer, little more than ``PART``
    characters, so that a conversation of any length streams through its task.
    """
    rows = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text"))
    schema = "conv_id long, part long, formatted string, generation array<struct<start: long, end: long>>"
    arrow_schema = arrow_of(conversations.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = template_function(template)
        for conv_id, own in groupby(records(batches), itemgetter("conv_id")):
            begins = [False]
            for part, (text, spans) in enumerate(parts_of(render(announced(own, begins)), begins)):
                yield to_batch([(conv_id, part, text, spans)], arrow_schema)

    return rows.mapInArrow(run, schema)


def announced(turns: Iterator[dict], begins: list[bool]) -> Iterator[dict]:
    for turn in turns:
        begins[0] = True
        yield turn


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in output of the default template."""
    for turn in TURN.finditer(formatted):
        yield unescape(turn[1]), unescape(turn[2])


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back; one row each.

    ``parts`` comes from ``format_conversations`` with the default template and
    keeps its order, so nothing is sorted again. Returns ``conv_id``,
    ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (of the text to be generated) and
    ``formatted_chars``.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    arrow_schema = arrow_of(parts.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for conv_id, own in groupby(records(batches), itemgetter("conv_id")):
            n_turns = loss_chars = chars = 0
            turns, loss = hashlib.sha256(), hashlib.sha256()
            for part in own:
                text = part["formatted"]
                chars += len(text)
                for role, said in read_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in part["generation"]:
                    learnt = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(learnt)
                    loss.update(learnt.encode())
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(out) == 1000:
                yield to_batch(out, arrow_schema)
                out = []
        if out:
            yield to_batch(out, arrow_schema)

    return parts.mapInArrow(run, schema)
