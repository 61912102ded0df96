"""Compile chat templates, written in a sandboxed subset of the Jinja syntax, to Python closures.

    {{ expression }}   {% if %} {% elif %} {% else %} {% endif %}   {% for name in list %} {% endfor %}
    {% set name = expression %}   {% generation %} training target {% endgeneration %}   {# comment #}

A `-` inside a delimiter strips adjacent whitespace. Expressions support strings, integers, lists, `true`, `false`,
`none`, `a.b`, `a[b]`, `a[b:c:d]`, `a | filter`, `a is [not] test`, `+ - % ~`, comparisons, `[not] in`, `not`, `and`,
`or` and `a if b else c`. A loop defines `loop.index`, `index0`, `first`, `last`, `length`, `previtem` and `nextitem`.
Undefined values are `none`, which renders as an empty string and is ignored by `+`. Any other invalid usage raises
`TemplateError`.

A template can only index the dicts, lists and strings passed to it and apply the filters it was compiled with. It
cannot access attributes of Python objects or call them, and nothing is passed to `eval`.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from typing import Any, NamedTuple

_STRING_PATTERN = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
_TAG_RE = re.compile(
    rf"""\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^"'])*?)(-?)([}}%])\}}""",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPE_SEQUENCES = {"n": "\n", "r": "\r", "t": "\t"}


class TemplateError(ValueError):
    """Raised when a template is malformed or applies an operator to unsupported operands."""


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    in_range = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_range else None


def _get_slice(container: Any, *bounds: int | None) -> Any:
    return container[slice(*bounds)] if isinstance(container, list | str) else None


def _add(left: Any, right: Any) -> Any:
    return right if left is None else left if right is None else left + right


def _apply(func: Callable, *args: Any) -> Any:
    try:
        return func(*args)
    except (TypeError, ValueError, ZeroDivisionError) as error:
        raise TemplateError(str(error)) from error


_TESTS = {
    "defined": lambda value: value is not None,
    "undefined": lambda value: value is None,
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
    "mapping": lambda value: isinstance(value, dict),
    "even": lambda value: operator.index(value) % 2 == 0,
    "odd": lambda value: operator.index(value) % 2 == 1,
}

FILTERS = {
    "trim": lambda value: _as_text(value).strip(),
    "lower": lambda value: _as_text(value).lower(),
    "upper": lambda value: _as_text(value).upper(),
    "capitalize": lambda value: _as_text(value).capitalize(),
    "length": lambda value: len(value or ""),
    "first": lambda value: _get_item(value, 0),
    "last": lambda value: _get_item(value, -1),
}

# Binary operators, from lowest to highest precedence.
_OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    | {"in": lambda item, container: item in (container or ())}
    | {"not": lambda item, container: item not in (container or ())},
    {"+": _add, "-": operator.sub},
    {"~": lambda left, right: _as_text(left) + _as_text(right)},
    {"%": lambda left, right: operator.index(left) % right},
)


class Node(NamedTuple):
    """A syntax tree node. `value` is a constant, a name or a function, depending on `kind`."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def _make_text_node(text: str) -> Node:
    return Node("output", None, (Node("constant", text),))


class _TagParser:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.source = source
        self.tokens = deque([*_TOKEN_RE.findall(source), ""])
        self.filters = filters

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self.source.strip()!r}")

    def take(self, *accepted: str) -> str | None:
        return self.tokens.popleft() if self.tokens[0] in accepted else None

    def expect(self, expected: str) -> None:
        if self.take(expected) is None:
            raise self.error(
                f"expected {expected or 'the end'}, found {self.tokens[0] or 'the end'}"
            )

    def name(self) -> str:
        if not self.tokens[0].isidentifier():
            raise self.error(f"expected a name, found {self.tokens[0] or 'the end'}")
        return self.tokens.popleft()

    def until(self, end_token: str = "") -> Node:
        node = self._expression()
        self.expect(end_token)
        return node

    def _expression(self) -> Node:
        node = self._either()
        if not self.take("if"):
            return node
        return Node(
            "if",
            None,
            (
                self._either(),
                node,
                self._expression() if self.take("else") else Node("constant"),
            ),
        )

    def _either(self) -> Node:
        node = self._both()
        return Node("or", None, (node, self._either())) if self.take("or") else node

    def _both(self) -> Node:
        node = self._negation()
        return Node("and", None, (node, self._both())) if self.take("and") else node

    def _negation(self) -> Node:
        return (
            Node("call", operator.not_, (self._negation(),))
            if self.take("not")
            else self._binary(0)
        )

    def _binary(self, level: int) -> Node:
        if level == len(_OPERATORS):
            return (
                Node("call", operator.neg, (self._binary(level),))
                if self.take("-")
                else self._postfix()
            )
        node = self._binary(level + 1)
        while op := self.take(*_OPERATORS[level]):
            if op == "not":
                self.expect("in")
            node = Node("call", _OPERATORS[level][op], (node, self._binary(level + 1)))
        return node

    def _postfix(self) -> Node:
        node = self._atom()
        while op := self.take(".", "[", "|", "is"):
            if op == ".":
                node = Node("call", _get_item, (node, Node("constant", self.name())))
            elif op == "[":
                node = self._subscript(node)
            elif op == "|":
                node = Node("call", self._known("filter", self.filters), (node,))
            else:
                negated = self.take("not")
                node = Node("call", self._known("test", _TESTS), (node,))
                node = Node("call", operator.not_, (node,)) if negated else node
        return node

    def _known(self, kind: str, functions: Mapping[str, Callable]) -> Callable:
        if (name := self.name()) not in functions:
            raise self.error(f"unknown {kind} {name}")
        return functions[name]

    def _subscript(self, container: Node) -> Node:
        bounds = [Node("constant") if self.tokens[0] == ":" else self._expression()]
        while len(bounds) < 3 and self.take(":"):
            bounds.append(
                Node("constant") if self.tokens[0] in (":", "]") else self._expression()
            )
        self.expect("]")
        return Node(
            "call", _get_item if len(bounds) == 1 else _get_slice, (container, *bounds)
        )

    def _atom(self) -> Node:
        if self.take("("):
            return self.until(")")
        if self.take("["):
            elements = []
            while not self.take("]"):
                elements.append(self._expression())
                if self.tokens[0] != "]":
                    self.expect(",")
            return Node("call", lambda *values: list(values), tuple(elements))
        if self.tokens[0].isdecimal():
            return Node("constant", int(self.tokens.popleft()))
        if len(self.tokens[0]) > 1 and self.tokens[0][0] in "\"'":
            literal = self.tokens.popleft()[1:-1]
            return Node(
                "constant",
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPE_SEQUENCES.get(match[1], match[1]),
                    literal,
                ),
            )
        name = self.name()
        return (
            Node("constant", _LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Node("name", name)
        )


def _parts(source: str, filters: Mapping[str, Callable]) -> Iterator[Node | _TagParser]:
    """Yield parsed nodes for text and `{{ }}` expressions, and an unconsumed `_TagParser` for each statement."""
    position, strip_next = 0, False
    for match in [*_TAG_RE.finditer(source), None]:
        text = source[position : match.start() if match else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed delimiter in {text!r}")
        open_delim, strip_before, body, strip_after, close_delim = (
            match.groups() if match else (None,) * 5
        )
        if (open_delim == "%") != (close_delim == "%"):
            raise TemplateError(f"mismatched delimiters in {match[0]!r}")
        text = text.lstrip() if strip_next else text
        yield _make_text_node(text.rstrip() if strip_before else text)
        if open_delim:
            yield (
                _TagParser(body, filters)
                if open_delim == "%"
                else Node("output", None, (_TagParser(body, filters).until(),))
            )
        position = match and match.end()
        strip_next = strip_after


def _parse_block(
    parts: Iterator[Node | _TagParser], *end_keywords: str
) -> tuple[Node, str, _TagParser | None]:
    """Parse statements up to one of `end_keywords`. Return the block, that keyword and the parser for its tag."""
    nodes = []
    for part in parts:
        if isinstance(part, Node):
            nodes.append(part)
        elif (keyword := part.name()) not in end_keywords:
            nodes.append(_parse_statement(keyword, part, parts))
        else:
            if keyword != "elif":
                part.expect("")
            return Node("block", None, tuple(nodes)), keyword, part
    if end_keywords:
        raise TemplateError(f"missing {end_keywords[-1]}")
    return Node("block", None, tuple(nodes)), "", None


def _parse_statement(
    keyword: str, tag: _TagParser, parts: Iterator[Node | _TagParser]
) -> Node:
    if keyword == "if":
        condition, (body, end_keyword, tag), else_body = (
            tag.until(),
            _parse_block(parts, "elif", "else", "endif"),
            Node("block"),
        )
        if end_keyword != "endif":
            else_body = (
                _parse_statement("if", tag, parts)
                if end_keyword == "elif"
                else _parse_block(parts, "endif")[0]
            )
        return Node("if", None, (condition, body, else_body))
    if keyword == "generation":
        tag.expect("")
        return Node("generation", None, (_parse_block(parts, "endgeneration")[0],))
    if keyword not in ("for", "set"):
        raise tag.error(f"unexpected {keyword}")
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    return Node(
        keyword,
        name,
        (
            (tag.until(), _parse_block(parts, "endfor")[0])
            if keyword == "for"
            else (tag.until(),)
        ),
    )


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_parts(source, filters))[0]


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate subtrees that depend only on literals and `constants`, and merge adjacent text nodes."""
    if node.kind in ("for", "set") and node.value in constants:
        raise TemplateError(f"{node.value} is a constant")
    children = tuple(fold_constants(child, constants) for child in node.children)
    match node.kind, children:
        case "name", _ if node.value in constants:
            return Node("constant", constants[node.value])
        case "call", _ if all(child.kind == "constant" for child in children):
            return Node(
                "constant", _apply(node.value, *(child.value for child in children))
            )
        case "if", (Node("constant", condition), body, else_body):
            return body if condition else else_body
        case "and" | "or", (Node("constant") as left, right):
            return right if bool(left.value) == (node.kind == "and") else left
        case "block", _:
            merged = []
            for child in (
                part
                for subtree in children
                for part in (subtree.children if subtree.kind == "block" else [subtree])
            ):
                match merged[-1:], child:
                    case _, Node("output", _, (Node("constant", None | ""),)):
                        continue
                    case [Node("output", _, (Node("constant", left),))], Node(
                        "output", _, (Node("constant", right),)
                    ):
                        merged[-1] = _make_text_node(_as_text(left) + _as_text(right))
                    case _:
                        merged.append(child)
            return Node("block", None, tuple(merged))
    return node._replace(children=children)


class RenderBuffer:
    """Accumulates rendered text `parts`, their `length` and half-open generation block `spans`, in code points."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


Closure = Callable[[dict, RenderBuffer], Any]


def compile_node(node: Node) -> Closure:
    """Compile a node to a `(scope, out)` closure that evaluates an expression or renders a statement into `out`."""
    value = node.value
    child_fns = [compile_node(child) for child in node.children]
    first, second, third = [*child_fns, None, None, None][:3]

    def render_block(scope: dict, out: RenderBuffer) -> None:
        for child_fn in child_fns:
            child_fn(scope, out)

    def render_output(scope: dict, out: RenderBuffer) -> None:
        out.parts.append(text := _as_text(first(scope, out)))
        out.length += len(text)

    def set_variable(scope: dict, out: RenderBuffer) -> None:
        scope[value] = first(scope, out)

    def render_loop(scope: dict, out: RenderBuffer) -> None:
        items = _apply(list, first(scope, out) or ())
        padded = [None, *items, None]
        for index, item in enumerate(items):
            loop_vars = {
                "index": index + 1,
                "index0": index,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            loop_vars |= {
                "length": len(items),
                "previtem": padded[index],
                "nextitem": padded[index + 2],
            }
            second({**scope, value: item, "loop": loop_vars}, out)

    def render_generation(scope: dict, out: RenderBuffer) -> None:
        start, n_prior_spans = out.length, len(out.spans)
        first(scope, out)
        out.spans[n_prior_spans:] = [(start, out.length)]

    def evaluate_call(scope: dict, out: RenderBuffer) -> Any:
        return _apply(value, *[child_fn(scope, out) for child_fn in child_fns])

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope.get(value),
        "and": lambda scope, out: first(scope, out) and second(scope, out),
        "or": lambda scope, out: first(scope, out) or second(scope, out),
        "if": lambda scope, out: (second if first(scope, out) else third)(scope, out),
        "call": evaluate_call,
        "block": render_block,
        "output": render_output,
        "set": set_variable,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]


def compile_template(
    source: str,
    constants: Mapping[str, Any] | None = None,
    filters: Mapping[str, Callable] | None = None,
) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """Compile a template to a function that takes keyword variables and returns the text and its generation spans."""
    render_root = compile_node(
        fold_constants(parse(source, FILTERS | dict(filters or {})), constants or {})
    )

    def render(**variables: Any) -> tuple[str, list[tuple[int, int]]]:
        render_root(variables, out := RenderBuffer())
        return "".join(out.parts), out.spans

    return render
