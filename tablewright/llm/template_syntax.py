"""Abstract syntax tree (AST) and parser for chat templates.

The language is a small subset of Jinja::

    {{ expression }}    {# comment #}    a "-" inside a delimiter strips adjacent whitespace
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} ... {% endfor %}      exactly once, at the top level
    {% generation %} ... {% endgeneration %}            marks the model's training targets

Expressions support literals, ``+ ~ - %``, comparisons, ``in``, ``and or not``, ``a if b else c``
and ``FILTERS``. The loop exposes ``message.role``, ``message.content``, ``loop.index``,
``loop.index0``, ``loop.first`` and ``loop.last``.

Sandboxing relies entirely on this restricted grammar: names are resolved at parse time, and there
is no syntax for arbitrary attribute access, function calls, string repetition or other loops.
"""

from __future__ import annotations

import ast
import re
from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass

FILTERS = ("capitalize", "length", "lower", "trim", "upper")
MESSAGE_FIELDS = ("role", "content")
LOOP_FIELDS = ("index", "index0", "first", "last")

_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_BODY = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{\{{{_TAG_BODY}\}}\}}|\{{%{_TAG_BODY}%\}}|\{{#.*?#\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_LITERALS = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_OPERATORS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Operation:
    name: str
    operands: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression or statement."""

    condition: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order."""

    parts: tuple[Node, ...]


@dataclass(frozen=True)
class Generation:
    body: Node


Node = Constant | Field | Operation | Conditional | Block | Generation


def parse(source: str, constants: Mapping[str, object]) -> tuple[Block, Block, Block]:
    """Parse a template into ASTs for the sections before, inside and after the message loop."""
    parser = _Parser(
        source, {name: Constant(v) for name, v in {**_LITERALS, **constants}.items()}
    )
    prefix, _ = parser.block("for")
    loop_var = parser.take()
    outer_scope = parser.names
    parser.expect("in", "messages")
    parser.names = outer_scope | {
        f"{loop_var}.{name}": Field(name) for name in MESSAGE_FIELDS
    }
    parser.names |= {f"loop.{name}": Field(name) for name in LOOP_FIELDS}
    body, _ = parser.block("endfor")
    parser.names = outer_scope
    suffix, _ = parser.block()
    return prefix, body, suffix


class _Parser:
    def __init__(self, source: str, names: dict[str, Node]):
        pieces = _TAG.split(source)
        for i in range(1, len(pieces), 2):
            if pieces[i][2] == "-":
                pieces[i - 1] = pieces[i - 1].rstrip()
            if pieces[i][-3] == "-":
                pieces[i + 1] = pieces[i + 1].lstrip()
        if any(re.search(r"\{[{%#]", text) for text in pieces[::2]):
            raise TemplateError("a tag is not closed")
        self.pieces = deque(pieces)
        self.tokens = deque()
        self.names = names

    def block(self, *end_tags: str) -> tuple[Block, str | None]:
        """Parse until one of ``end_tags``, or to the end of the input if none are given."""
        parts = []
        while piece := self._next_piece():
            if piece.startswith("{{"):
                parts.append(self._expression())
            elif not piece.startswith("{%"):
                parts.append(Constant("" if piece.startswith("{#") else piece))
            elif (keyword := self.take()) in end_tags:
                return Block(tuple(parts)), keyword
            elif keyword == "if":
                parts.append(self._branches())
            elif keyword == "generation":
                parts.append(Generation(self.block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {piece}")
        if end_tags:
            raise TemplateError(f"missing {{% {end_tags[-1]} %}}")
        return Block(tuple(parts)), None

    def take(self) -> str:
        if not self.tokens:
            raise TemplateError("a tag ends too early")
        return self.tokens.popleft()

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if (found := self.take()) != token:
                raise TemplateError(f"expected {token!r}, found {found!r}")

    def _accept(self, *options: str) -> str | None:
        return self.take() if self.tokens and self.tokens[0] in options else None

    def _next_piece(self) -> str | None:
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        while self.pieces:
            if piece := self.pieces.popleft():
                if piece.startswith(("{{", "{%")):
                    tag_body = piece[2:-2].removeprefix("-").removesuffix("-")
                    self.tokens = deque(_TOKEN.findall(tag_body))
                return piece
        return None

    def _branches(self) -> Conditional:
        condition = self._expression()
        then, end_tag = self.block("elif", "else", "endif")
        if end_tag == "elif":
            return Conditional(condition, then, self._branches())
        return Conditional(
            condition, then, self.block("endif")[0] if end_tag == "else" else Block(())
        )

    def _expression(self) -> Node:
        value = self._operation(0)
        if not self._accept("if"):
            return value
        condition = self._operation(0)
        self.expect("else")
        return Conditional(condition, value, self._expression())

    def _operation(self, precedence: int) -> Node:
        if precedence == len(_OPERATORS):
            return self._filtered()
        if _OPERATORS[precedence] == ("not",):
            if self._accept("not"):
                return Operation("not", (self._operation(precedence),))
            return self._operation(precedence + 1)
        left = self._operation(precedence + 1)
        while name := self._accept(*_OPERATORS[precedence]):
            left = Operation(name, (left, self._operation(precedence + 1)))
        return left

    def _filtered(self) -> Node:
        value = self._atom()
        while self._accept("|"):
            if (name := self.take()) not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            value = Operation(name, (value,))
        return value

    def _atom(self) -> Node:
        token = self.take()
        if token == "(":
            value = self._expression()
            self.expect(")")
            return value
        if token.isdecimal():
            return Constant(int(token))
        if token[0] in "'\"":
            return Constant(
                ast.literal_eval(token.replace("\r", r"\r").replace("\n", r"\n"))
            )
        if self._accept("."):
            token = f"{token}.{self.take()}"
        elif self._accept("["):
            token = f"{token}.{self.take()[1:-1]}"
            self.expect("]")
        if token not in self.names:
            raise TemplateError(f"unknown name {token!r}")
        return self.names[token]
