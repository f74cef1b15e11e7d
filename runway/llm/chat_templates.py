"""Chat formatting with templates that are compiled to Python closures.

The template language is a small part of Jinja's: ``{{ value }}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, ``{% for message in messages %}`` and
``{% generation %}``, which marks what a model is to learn. Expressions know strings,
numbers, names, fields (``message.role``, ``loop.first``), ``+``, ``==``, ``!=``,
``not``, ``and``, ``or``, parentheses and the filters below. There are no calls and no
access to Python objects, so a template can't do anything but make text.

Every value that a template prints is escaped: a control string such as ``<|im_end|>``
inside a message becomes ``<\\|im_end|>``, and :func:`unescaped` takes that back. Only the
template's own text can hold control strings.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.llm.spans import SPANS

CHATML = (
    "{% for message in messages %}<|im_start|>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text }}{% endgeneration %}"
    "{% else %}{{ message.text }}{% endif %}<|im_end|>\n{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}"
)
#: A formatted conversation is cut into rows of about this many characters, between two messages or values.
PART_CHARS = 1_000_000

Pieces = Iterator[tuple[str, bool]]


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def one_line(text: str) -> str:
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "line": one_line}
OPERATIONS = {
    "+": lambda a, b: _text(a) + _text(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def _text(value) -> str:
    return "" if value is None else str(value)


class TemplateError(ValueError):
    """The template can't be compiled."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Applied:
    """An operation or filter and what it is applied to."""

    name: str
    of: tuple


@dataclass(frozen=True)
class Printed:
    value: object


@dataclass(frozen=True)
class Choice:
    condition: object
    then: tuple
    other: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    over: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


class _Expression:
    """Recursive descent over the tokens of one expression; folds constants as it goes."""

    TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*)|(==|!=|[+()|]))")
    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            found = self.TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(next((kind, x) for kind, x in zip(("text", "number", "name", "sign"), found.groups()) if x is not None))
            at = found.end()

    def whole(self):
        value = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def taken(self, *signs: str) -> str | None:
        return self.tokens.pop(0)[1] if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in signs else None

    def binary(self, level: int):
        if level == len(self.LEVELS):
            return self.filtered()
        if level == 2 and self.taken("not"):
            return _folded("not", self.binary(level))
        value = self.binary(level + 1)
        while sign := self.taken(*self.LEVELS[level]):
            value = _folded(sign, value, self.binary(level + 1))
        return value

    def filtered(self):
        value = self.single()
        while self.taken("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            value = _folded(name, value)
        return value

    def single(self):
        if self.taken("("):
            value = self.binary(0)
            if not self.taken(")"):
                raise TemplateError("missing )")
            return value
        kind, token = self.tokens.pop(0) if self.tokens else ("end", "")
        if kind == "text":
            return Constant(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), token[1:-1]))
        if kind == "number":
            return Constant(int(token))
        if kind == "name":
            return Constant({"true": True, "false": False, "none": None}[token]) if token in ("true", "false", "none") else Name(tuple(token.split(".")))
        raise TemplateError(f"a value is missing before {token!r}")


def _operation(name: str) -> Callable:
    if name == "not":
        return lambda a: not a
    return OPERATIONS.get(name) or (lambda a: FILTERS[name](_text(a)))


def _folded(name: str, *of):
    if all(isinstance(x, Constant) for x in of):
        return Constant(_operation(name)(*(x.value for x in of)))
    return Applied(name, of)


def parsed(template: str) -> tuple:
    """The syntax tree, without branches that can't be reached and with neighbouring constant text joined."""
    tokens = [t for t in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S) if t]
    tree = _block(tokens, ())
    if tokens:
        raise TemplateError(f"unexpected {tokens[0]}")
    return tree


def _block(tokens: list[str], until: tuple[str, ...]) -> tuple:
    nodes: list = []

    def add(*new) -> None:
        for node in new:
            if isinstance(node, Constant) and nodes and isinstance(nodes[-1], Constant):
                node = Constant(nodes.pop().value + node.value)
            nodes.append(node)

    while tokens:
        token = tokens[0]
        word = re.match(r"\{%\s*(\w*)", token)
        if word and word[1] in until:
            return tuple(nodes)
        tokens.pop(0)
        if token.startswith("{{"):
            value = _Expression(token[2:-2]).whole()
            add(Constant(escaped(_text(value.value))) if isinstance(value, Constant) else Printed(value))
        elif not word:
            add(Constant(token))
        elif word[1] == "if":
            add(*_choice(tokens, token[word.end() : -2]))
        elif word[1] == "for":
            head = re.fullmatch(r"\s*(\w+)\s+in\s+(.*?)\s*", token[word.end() : -2], re.S)
            if not head:
                raise TemplateError(f"cannot read {token}")
            body = _block(tokens, ("endfor",))
            _end(tokens, "endfor")
            add(Loop(head[1], _Expression(head[2]).whole(), body))
        elif word[1] == "generation":
            body = _block(tokens, ("endgeneration",))
            _end(tokens, "endgeneration")
            add(Generation(body))
        else:
            raise TemplateError(f"unexpected {token}")
    if until:
        raise TemplateError(f"missing {until[-1]}")
    return tuple(nodes)


def _end(tokens: list[str], word: str) -> None:
    if not tokens or not re.fullmatch(rf"\{{%\s*{word}\s*%\}}", tokens.pop(0)):
        raise TemplateError(f"missing {word}")


def _choice(tokens: list[str], condition: str) -> tuple:
    """The nodes that an ``if`` leaves: one of its branches if the condition is constant."""
    test = _Expression(condition).whole()
    then, other = _block(tokens, ("elif", "else", "endif")), ()
    word = re.match(r"\{%\s*(\w+)(.*)%\}", tokens[0], re.S) if tokens else None
    if word and word[1] == "elif":
        tokens.pop(0)
        other = _choice(tokens, word[2])
    else:
        if word and word[1] == "else":
            tokens.pop(0)
            other = _block(tokens, ("endif",))
        _end(tokens, "endif")
    if isinstance(test, Constant):
        return then if test.value else other
    return (Choice(test, then, other),)


def _evaluator(node) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        first, *fields = node.path

        def look_up(names: dict):
            value = names.get(first)
            for field in fields:
                value = value.get(field) if isinstance(value, dict) else None
            return value

        return look_up
    operation, parts = _operation(node.name), [_evaluator(x) for x in node.of]
    return lambda names: operation(*(part(names) for part in parts))


def _writer(nodes: tuple, learned: bool = False) -> Callable[[dict], Pieces]:
    parts = [_node_writer(node, learned) for node in nodes]

    def write(names: dict) -> Pieces:
        for part in parts:
            yield from part(names)

    return write


def _node_writer(node, learned: bool) -> Callable[[dict], Pieces]:
    if isinstance(node, Constant):
        piece = ((node.value, learned),)
        return lambda names: piece
    if isinstance(node, Generation):
        return _writer(node.body, True)
    if isinstance(node, Printed):
        value = _evaluator(node.value)
        return lambda names: ((escaped(_text(value(names))), learned),)
    if isinstance(node, Choice):
        test, then, other = _evaluator(node.condition), _writer(node.then, learned), _writer(node.other, learned)
        return lambda names: then(names) if test(names) else other(names)
    items, body = _evaluator(node.over), _writer(node.body, learned)

    def loop(names: dict) -> Pieces:
        ahead = iter(items(names) or ())
        item = next(ahead, loop)
        for i in itertools.count():
            if item is loop:
                return
            following = next(ahead, loop)
            yield from body(names | {node.name: item, "loop": {"index0": i, "index": i + 1, "first": i == 0, "last": following is loop}})
            item = following

    return loop


def compiled(template: str) -> Callable[[Iterable[dict], dict], Pieces]:
    """A function of messages and further names that yields pieces of text and whether they are to be learned.

    Messages are taken one at a time, so a conversation needn't fit into memory.
    """
    write = _writer(parsed(template))
    return lambda messages, names: write(names | {"messages": messages})


def formatted(
    conversations: DataFrame,
    template: str = CHATML,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    add_generation_prompt: bool = False,
) -> DataFrame:
    """``conversation_col, part, text, learned`` of every conversation, in order within each partition.

    ``learned`` lists the generation marks as spans of code points of the part. A
    conversation is one row unless it is longer than a million characters. Null roles and
    texts are empty; rows with the same turn are ordered by role and text; rows without a
    conversation id form one conversation. Rows are streamed through the template, so a
    conversation with very many turns takes no more memory than a short one.
    """
    parsed(template)  # errors belong to the driver
    kind = conversations.schema[conversation_col].dataType.simpleString()

    def parts(rows: Iterator[dict]) -> Iterator[dict]:
        write = compiled(template)
        for key, turns in itertools.groupby(rows, lambda row: row["key"]):
            part, held, size, learned = 0, [], 0, []
            for text, marked in write(turns, {"add_generation_prompt": add_generation_prompt}):
                if size >= PART_CHARS:
                    yield {"key": key, "part": part, "text": "".join(held), "learned": learned}
                    part, held, size, learned = part + 1, [], 0, []
                if marked and text:
                    learned.append({"start": size, "end": size + len(text)})
                held.append(text)
                size += len(text)
            yield {"key": key, "part": part, "text": "".join(held), "learned": learned}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None

        def rows() -> Iterator[dict]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field("key").type
                for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                    yield from part.to_pylist()

        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        held, size = [], 0
        for part in itertools.chain(parts(rows()), [None]):
            if part:
                held.append(part)
                size += len(part["text"])
            if held and (part is None or size >= PART_CHARS or len(held) >= 1000):
                yield pa.RecordBatch.from_pylist(held, pa.schema({"key": key_type, "part": pa.int64(), "text": pa.string(), "learned": pa.list_(span)}))
                held, size = [], 0

    names = {"key": conversation_col, "turn": turn_col, "role": role_col, "text": text_col}
    rows = conversations.select(*[F.col(f"`{c}`").alias(name) for name, c in names.items()])
    ordered = rows.repartition(F.col("key")).sortWithinPartitions("key", "turn", "role", "text")
    out = ordered.mapInArrow(write, f"key {kind}, part bigint, text string, learned {SPANS}")
    return out.withColumnRenamed("key", conversation_col)


_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def turns_of(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a conversation formatted with :data:`CHATML`."""
    rest = ""
    for part in parts:
        rest, end = rest + part, 0
        for turn in _TURN.finditer(rest):
            yield many_lines(unescaped(turn[1])), unescaped(turn[2])
            end = turn.end()
        rest = rest[end:]
