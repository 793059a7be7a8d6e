"""A small sandboxed template language for conversations, compiled to Python closures.

Text stands for itself; ``{{ expression }}`` prints a value.  Statements are
``{% for x in list %}``, ``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and
``{% generation %}``, each with its ``{% end... %}``; what is printed inside a
generation block is what a model is trained on.  Expressions have strings,
whole numbers, ``true``, ``false``, names, fields (``message.role``), ``==``,
``!=``, ``+`` (joins text), ``not``, ``and``, ``or``, parentheses and the filters
``escape``, ``trim``, ``lower`` and ``upper``.  A field is looked up in a mapping
and never in a Python object, and nothing can be called, so a template reaches
no more than what it is given.

A template is parsed into a tree, constant parts are worked out once, and each
node becomes a closure.  Rendering is lazy: a conversation of any length is read
and printed turn by turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

Piece = tuple[str, bool]
Scope = dict[str, Any]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_SIGNS = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()]))")


class TemplateError(ValueError):
    """The template is not well formed, or asks for what it was not given."""


@dataclass(frozen=True)
class Literal:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operation on values: a field, an operator or a filter."""

    what: str
    on: tuple[Any, ...]


@dataclass(frozen=True)
class Print:
    value: Any


@dataclass(frozen=True)
class If:
    test: Any
    then: tuple[Any, ...]
    other: tuple[Any, ...]


@dataclass(frozen=True)
class For:
    name: str
    items: Any
    body: tuple[Any, ...]


@dataclass(frozen=True)
class Generation:
    body: tuple[Any, ...]


class Controls:
    """Strings that mark turns, and how texts that contain them are written.

    A backslash is doubled, and one more stands after the first character of a
    control string, so no text contains a control string and each can be read
    back.
    """

    def __init__(self, strings: Iterable[str]):
        self.strings = tuple(strings)
        if any("\\" in s or len(s) < 2 for s in self.strings):
            raise TemplateError("a control string has two characters or more and no backslash")
        any_of = "|".join(map(re.escape, self.strings))
        self._starts = re.compile(f"(?=(?:{any_of}))(.)", re.S) if any_of else None

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        return self._starts.sub(r"\1\\", text) if self._starts else text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text) if "\\" in text else text


class _Parser:
    def __init__(self, source: str):
        self.parts: list[tuple[str, str]] = []
        at = 0
        for tag in _TAGS.finditer(source):
            self.parts.append(("text", source[at:tag.start()]))
            self.parts.append(("print", tag[1]) if tag[1] is not None else ("do", tag[2].strip()))
            at = tag.end()
        self.parts.append(("text", source[at:]))
        self.at = 0

    def body(self, *ends: str) -> tuple[tuple[Any, ...], str]:
        """Nodes up to one of the statements ``ends``, and that statement."""
        nodes: list[Any] = []
        while self.at < len(self.parts):
            kind, text = self.parts[self.at]
            self.at += 1
            if kind == "text":
                nodes += [Print(Literal(text))] if text else []
            elif kind == "print":
                nodes.append(Print(self.expression(text)))
            elif text.split(" ")[0] in ends:
                return tuple(nodes), text
            else:
                nodes.append(self.statement(text))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return tuple(nodes), ""

    def statement(self, text: str) -> Any:
        if loop := re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", text, re.S):
            return For(loop[1], self.expression(loop[2]), self.body("endfor")[0])
        if text == "generation":
            return Generation(self.body("endgeneration")[0])
        if text.startswith("if "):
            return self.choice(text[3:])
        raise TemplateError(f"unknown statement: {text}")

    def choice(self, test: str) -> If:
        then, end = self.body("elif", "else", "endif")
        other: tuple[Any, ...] = ()
        if end.startswith("elif "):
            other = (self.choice(end[5:]),)
        elif end == "else":
            other = self.body("endif")[0]
        return If(self.expression(test), then, other)

    def expression(self, text: str) -> Any:
        signs, at = [], 0
        text = text.rstrip()
        while at < len(text):
            sign = _SIGNS.match(text, at)
            if not sign:
                raise TemplateError(f"cannot read: {text[at:]}")
            signs.append((sign.lastindex, sign[sign.lastindex]))
            at = sign.end()
        signs.append((0, ""))
        signs.reverse()
        value = self.either(signs)
        if signs[-1][0]:
            raise TemplateError(f"unexpected {signs[-1][1]} in: {text}")
        return value

    def _chain(self, signs: list, words: tuple[str, ...], below: Callable[[list], Any]) -> Any:
        value = below(signs)
        while signs[-1][0] in (3, 4) and signs[-1][1] in words:
            word = signs.pop()[1]
            value = Apply(word, (value, below(signs)))
        return value

    def either(self, signs: list) -> Any:
        return self._chain(signs, ("or",), lambda s: self._chain(s, ("and",), self.negated))

    def negated(self, signs: list) -> Any:
        if signs[-1] == (3, "not"):
            signs.pop()
            return Apply("not", (self.negated(signs),))
        return self._chain(signs, ("==", "!="), lambda s: self._chain(s, ("+",), self.filtered))

    def filtered(self, signs: list) -> Any:
        kind, text = signs.pop()
        if kind == 1:
            value: Any = Literal(text[1:-1])
        elif kind == 2:
            value = Literal(int(text))
        elif kind == 3:
            value = Literal(text == "true") if text in ("true", "false") else Name(text)
        elif text == "(":
            value = self.either(signs)
            if signs.pop()[1] != ")":
                raise TemplateError("missing )")
        else:
            raise TemplateError(f"unexpected {text or 'end'}")
        while signs[-1][0] == 4 and signs[-1][1] in (".", "|"):
            sign = signs.pop()[1]
            kind, name = signs.pop()
            if kind != 3:
                raise TemplateError(f"a name must follow {sign}")
            value = Apply("." + name, (value,)) if sign == "." else Apply("|" + name, (value,))
        return value


def _operation(what: str, controls: Controls) -> Callable[..., Any]:
    if what.startswith("."):
        def field(value: Any, name: str = what[1:]) -> Any:
            if not isinstance(value, Mapping) or name not in value:
                raise TemplateError(f"no field {name}")
            return value[name]
        return field
    known: dict[str, Callable[..., Any]] = {
        "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: _text(a) + _text(b),
        "not": lambda a: not a, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
        "|escape": lambda a: controls.escape(_text(a)), "|trim": lambda a: _text(a).strip(),
        "|lower": lambda a: _text(a).lower(), "|upper": lambda a: _text(a).upper()}
    if what not in known:
        raise TemplateError(f"unknown filter {what[1:]}")
    return known[what]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def folded(node: Any, controls: Controls) -> Any:
    """The node with constant parts worked out."""
    if isinstance(node, Apply):
        on = tuple(folded(x, controls) for x in node.on)
        run = _operation(node.what, controls)
        return Literal(run(*(x.value for x in on))) if all(isinstance(x, Literal) for x in on) else Apply(node.what, on)
    if isinstance(node, Print):
        return Print(folded(node.value, controls))
    if isinstance(node, If):
        return If(folded(node.test, controls), folded_body(node.then, controls), folded_body(node.other, controls))
    if isinstance(node, For):
        return replace(node, items=folded(node.items, controls), body=folded_body(node.body, controls))
    if isinstance(node, Generation):
        return Generation(folded_body(node.body, controls))
    return node


def folded_body(nodes: Iterable[Any], controls: Controls) -> tuple[Any, ...]:
    """Fold each node, settle constant conditions and join neighbouring texts."""
    out: list[Any] = []
    for node in (folded(n, controls) for n in nodes):
        if isinstance(node, If) and isinstance(node.test, Literal):
            inner = node.then if node.test.value else node.other
        else:
            inner = (node,)
        for one in inner:
            constant = isinstance(one, Print) and isinstance(one.value, Literal)
            if constant and out and isinstance(out[-1], Print) and isinstance(out[-1].value, Literal):
                out[-1] = Print(Literal(_text(out[-1].value.value) + _text(one.value.value)))
            else:
                out.append(one)
    return tuple(out)


def _value(node: Any, controls: Controls) -> Callable[[Scope], Any]:
    if isinstance(node, Literal):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        def look_up(scope: Scope, name: str = node.name) -> Any:
            if name not in scope:
                raise TemplateError(f"unknown name {name}")
            return scope[name]
        return look_up
    on = [_value(x, controls) for x in node.on]
    run = _operation(node.what, controls)
    if len(on) == 1:
        return lambda scope, one=on[0]: run(one(scope))
    if node.what in ("and", "or"):
        stop = node.what == "or"
        return lambda scope: first if bool(first := on[0](scope)) == stop else on[1](scope)
    return lambda scope: run(on[0](scope), on[1](scope))


def _printer(nodes: Iterable[Any], controls: Controls, generated: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_step(n, controls, generated) for n in nodes]

    def run(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return run


def _step(node: Any, controls: Controls, generated: bool) -> Callable[[Scope], Iterator[Piece]]:
    if isinstance(node, Print):
        value = _value(node.value, controls)
        return lambda scope: iter(((_text(value(scope)), generated),))
    if isinstance(node, Generation):
        return _printer(node.body, controls, True)
    if isinstance(node, If):
        test = _value(node.test, controls)
        then, other = (_printer(x, controls, generated) for x in (node.then, node.other))
        return lambda scope: then(scope) if test(scope) else other(scope)
    items, body = _value(node.items, controls), _printer(node.body, controls, generated)

    def loop(scope: Scope) -> Iterator[Piece]:
        rest = iter(items(scope))
        end = object()
        item, index = next(rest, end), 0
        while item is not end:
            following = next(rest, end)
            about = {"index": index + 1, "first": index == 0, "last": following is end}
            yield from body(scope | {node.name: item, "loop": about})
            item, index = following, index + 1
    return loop


def compiled(source: str, controls: Controls) -> Callable[[Scope], Iterator[Piece]]:
    """A function from named values to pieces of text, each with whether it lies in a generation block."""
    return _printer(folded_body(_Parser(source).body()[0], controls), controls, False)
