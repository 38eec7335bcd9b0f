"""A small, sandboxed template language for chat formats, compiled to Python closures.

    {{ expression }}                                  writes a value
    {% for name in expression %} ... {% endfor %}     repeats over a list; loop_first, loop_last are set inside
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}          marks text that a model is to learn

Expressions have strings, integers, true, false, none, names, ``a.key`` and ``a['key']``,
``==``, ``!=``, ``in``, ``not``, ``and``, ``or``, ``+`` for texts, parentheses and
``value | filter``. A template reaches the values and filters that it is given and nothing
else: keys are looked up in dictionaries only, and there are no calls and no attributes.

The source is parsed to a syntax tree. Parts that don't depend on values are computed once,
and what remains becomes nested closures that write to an :class:`Output`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()\[\]]))", re.S)
_ESCAPES = {"n": "\n", "t": "\t"}
_CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template isn't valid, or asks for something that it isn't given."""


class Output:
    """Rendered text and the spans of it, in characters, that are marked for learning."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


# The syntax tree. Expressions:


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Operation:
    """An operator, or a filter, with its operands."""

    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` and ``or``: the right operand counts only if the left one doesn't decide."""

    either: bool
    left: object
    right: object


# Statements:


@dataclass
class Write:
    value: object


@dataclass
class For:
    name: str
    items: object
    body: list = field(default_factory=list)


@dataclass
class If:
    branches: list = field(default_factory=list)


@dataclass
class Generation:
    body: list = field(default_factory=list)


def _key(value: object, key: object) -> object:
    if not isinstance(value, dict) or key not in value:
        raise TemplateError(f"there is no {key!r}")
    return value[key]


def _plus(a: object, b: object) -> object:
    if not isinstance(a, str) or not isinstance(b, str):
        raise TemplateError("+ joins texts")
    return a + b


class _Expression:
    """Parser of one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            if not (found := _TOKEN.match(source, at)):
                raise TemplateError(f"unexpected text in {source!r}")
            self.tokens.append(next((i, t) for i, t in enumerate(found.groups()) if t is not None))
            at = found.end()
        self.filters = filters

    def _take(self, *texts: str) -> str | None:
        if self.tokens and self.tokens[0][0] >= 2 and self.tokens[0][1] in texts:
            return self.tokens.pop(0)[1]
        return None

    def _need(self, text: str) -> None:
        if not self._take(text):
            raise TemplateError(f"{text} is missing")

    def whole(self) -> object:
        value = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

    def _either(self) -> object:
        value = self._both()
        while self._take("or"):
            value = folded(Choice(True, value, self._both()))
        return value

    def _both(self) -> object:
        value = self._negated()
        while self._take("and"):
            value = folded(Choice(False, value, self._negated()))
        return value

    def _negated(self) -> object:
        if self._take("not"):
            return folded(Operation(lambda a: not a, (self._negated(),)))
        return self._compared()

    def _compared(self) -> object:
        value = self._sum()
        if sign := self._take("==", "!=", "in"):
            function = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "in": lambda a, b: a in b}[sign]
            value = folded(Operation(function, (value, self._sum())))
        return value

    def _sum(self) -> object:
        value = self._filtered()
        while self._take("+"):
            value = folded(Operation(_plus, (value, self._filtered())))
        return value

    def _filtered(self) -> object:
        value = self._reached()
        while self._take("|"):
            name = self.tokens.pop(0)[1] if self.tokens else ""
            if name not in self.filters:
                raise TemplateError(f"there is no filter {name!r}")
            value = folded(Operation(self.filters[name], (value,)))
        return value

    def _reached(self) -> object:
        value = self._single()
        while sign := self._take(".", "["):
            if sign == ".":
                if not self.tokens or self.tokens[0][0] != 2:
                    raise TemplateError("a key is missing")
                key: object = Constant(self.tokens.pop(0)[1])
            else:
                key = self._either()
                self._need("]")
            value = folded(Operation(_key, (value, key)))
        return value

    def _single(self) -> object:
        if self._take("("):
            value = self._either()
            self._need(")")
            return value
        if not self.tokens or self.tokens[0][0] == 3:
            raise TemplateError("a value is missing")
        kind, text = self.tokens.pop(0)
        if kind == 0:
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == 1:
            return Constant(int(text))
        return Constant(_CONSTANTS[text]) if text in _CONSTANTS else Name(text)


def folded(node: object) -> object:
    """The value itself where all operands are constant."""
    if isinstance(node, Operation) and all(isinstance(x, Constant) for x in node.operands):
        return Constant(node.function(*(x.value for x in node.operands)))
    if isinstance(node, Choice) and isinstance(node.left, Constant):
        return node.left if bool(node.left.value) == node.either else node.right
    return node


def parse(source: str, filters: dict[str, Callable]) -> list:
    """Syntax tree of a template: a list of statements."""
    top: list = []
    stack: list[tuple[str, object, list]] = [("", None, top)]
    at = 0
    for tag in _TAG.finditer(source):
        body = stack[-1][2]
        if tag.start() > at:
            body.append(Write(Constant(source[at : tag.start()])))
        at = tag.end()
        if tag[1] is not None:
            body.append(Write(_Expression(tag[1], filters).whole()))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for":
            if not (found := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s(.+)", rest, re.S)):
                raise TemplateError("for needs a name and a list")
            loop = For(found[1], _Expression(found[2], filters).whole())
            body.append(loop)
            stack.append(("for", loop, loop.body))
        elif word == "if":
            choice = If([(_Expression(rest, filters).whole(), [])])
            body.append(choice)
            stack.append(("if", choice, choice.branches[-1][1]))
        elif word in ("elif", "else") and stack[-1][0] == "if":
            choice = stack.pop()[1]
            choice.branches.append((_Expression(rest, filters).whole() if word == "elif" else Constant(True), []))
            stack.append(("if", choice, choice.branches[-1][1]))
        elif word == "generation":
            marked = Generation()
            body.append(marked)
            stack.append(("generation", marked, marked.body))
        elif word.startswith("end") and len(stack) > 1 and word[3:] == stack[-1][0]:
            stack.pop()
        else:
            raise TemplateError(f"unexpected {{% {tag[2].strip()} %}}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} has no end")
    if at < len(source):
        top.append(Write(Constant(source[at:])))
    return top


def simplified(nodes: list) -> list:
    """Statements with neighbouring constant text joined and decided branches taken."""
    out: list = []
    for node in nodes:
        if isinstance(node, If):
            branches = []
            for test, body in node.branches:
                if isinstance(test, Constant) and not test.value:
                    continue
                branches.append((test, simplified(body)))
                if isinstance(test, Constant):
                    break
            if not branches:
                continue
            new = branches[0][1] if isinstance(branches[0][0], Constant) else [If(branches)]
        elif isinstance(node, For):
            new = [For(node.name, node.items, simplified(node.body))]
        elif isinstance(node, Generation):
            new = [Generation(simplified(node.body))]
        else:
            new = [node]
        for one in new:
            last = out[-1] if out else None
            if isinstance(one, Write) and isinstance(last, Write) and isinstance(one.value, Constant) and isinstance(last.value, Constant):
                out[-1] = Write(Constant(_text(last.value.value) + _text(one.value.value)))
            else:
                out.append(one)
    return out


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


def _evaluator(node: object) -> Callable[[dict], object]:
    if isinstance(node, Constant):
        value = node.value
        return lambda names: value
    if isinstance(node, Name):
        name = node.name
        return lambda names: _key(names, name)
    if isinstance(node, Choice):
        left, right, either = _evaluator(node.left), _evaluator(node.right), node.either
        return lambda names: value if bool(value := left(names)) == either else right(names)
    function, operands = node.function, [_evaluator(x) for x in node.operands]
    if len(operands) == 1:
        (only,) = operands
        return lambda names: function(only(names))
    first, second = operands
    return lambda names: function(first(names), second(names))


def _writer(nodes: list) -> Callable[[dict, Output], None]:
    steps = [_step(node) for node in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _step(node: object) -> Callable[[dict, Output], None]:
    if isinstance(node, Write):
        if isinstance(node.value, Constant):
            text = _text(node.value.value)
            return lambda names, out: out.write(text)
        value = _evaluator(node.value)
        return lambda names, out: out.write(_text(value(names)))
    if isinstance(node, If):
        branches = [(_evaluator(test), _writer(body)) for test, body in node.branches]

        def choose(names: dict, out: Output) -> None:
            for test, body in branches:
                if test(names):
                    body(names, out)
                    return

        return choose
    body = _writer(node.body)
    if isinstance(node, Generation):

        def mark(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.spans.append((start, out.length))

        return mark
    items, name = _evaluator(node.items), node.name

    def repeat(names: dict, out: Output) -> None:
        values = items(names)
        if not isinstance(values, (list, tuple)):
            raise TemplateError("for needs a list")
        for i, value in enumerate(values):
            body(names | {name: value, "loop_first": i == 0, "loop_last": i == len(values) - 1}, out)

    return repeat


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that takes the template's values by name and returns the text and the marked spans."""
    write = _writer(simplified(parse(source, filters or {})))

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(names, out)
        return "".join(out.parts), out.spans

    return render
