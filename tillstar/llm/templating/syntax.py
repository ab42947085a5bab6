"""Tokenize and parse template source into an AST.

Supported statements are ``if``, ``elif``, ``else``, ``for``, ``set`` and ``generation``. As is usual
for chat templates, a statement or comment strips its leading indentation and one trailing newline.
A ``-`` inside any delimiter strips all whitespace on that side.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple, NoReturn

from tillstar.llm.templating import tree
from tillstar.llm.templating.operations import (
    FILTERS,
    FUNCTIONS,
    METHODS,
    OPERATORS,
    TESTS,
    TemplateError,
)

_TAG_START = re.compile(r"\s*(\{[{%#])-|^[ \t]*(\{[%#])|(\{[{%#])", re.MULTILINE)
_COMMENT_END = re.compile(r"-#\}\s*|#\}\n?")
_TAG_ENDS = {
    "{{": re.compile(r"\s*(?:-\}\}\s*|\}\})"),
    "{%": re.compile(r"\s*(?:-%\}\s*|%\}\n?)"),
}
_TOKEN_PATTERN = re.compile(
    r"""\s*(?:
        (?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
        | (?P<number>[0-9]{1,18})
        | (?P<name>[A-Za-z_][A-Za-z0-9_]*)
        | (?P<sign>[=!<>]=|//|[-+*%~|.,:=<>()\[\]])
    )""",
    re.VERBOSE | re.DOTALL,
)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "\\": "\\", "'": "'", '"': '"'}
_LITERALS = {"true": True, "false": False, "none": None}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-"),
    ("~",),
    ("*", "//", "%"),
)


class _Token(NamedTuple):
    kind: str
    text: str
    position: int


def parse(source: str) -> tree.Body:
    """Parse a template into statements. Raises ``TemplateError`` with the line number if malformed."""
    return _Parser(source).body(until=())[0]


def _tokenize(source: str) -> Iterator[_Token]:
    pos = 0
    while tag_start := _TAG_START.search(source, pos):
        yield _Token("text", source[pos : tag_start.start()], pos)
        delimiter = tag_start[tag_start.lastindex]
        pos = tag_start.end()
        if delimiter == "{#":
            tag_end = _COMMENT_END.search(source, pos) or _raise_syntax_error(
                source, pos, "the comment is not closed"
            )
        else:
            yield _Token("sign", delimiter, pos)
            while not (tag_end := _TAG_ENDS[delimiter].match(source, pos)):
                token = _TOKEN_PATTERN.match(source, pos) or _raise_syntax_error(
                    source, pos, "the tag is not closed"
                )
                yield _Token(token.lastgroup, token[token.lastgroup], pos)
                pos = token.end()
            yield _Token("sign", "end of tag", pos)
        pos = tag_end.end()
    yield _Token("text", source[pos:], pos)
    yield _Token("sign", "end of template", len(source))


def _raise_syntax_error(source: str, position: int, message: str) -> NoReturn:
    line_number = source.count("\n", 0, position) + 1
    raise TemplateError(f"line {line_number}: {message}")


def _make_operator_node(operator: str, *arguments: tree.Expression) -> tree.Apply:
    return tree.Apply(OPERATORS[operator], arguments)


class _Parser:
    """Recursive descent parser with one method per grammar rule."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._rest = _tokenize(source)
        self._token = next(self._rest)

    def body(self, until: tuple[str, ...]) -> tuple[tree.Body, str]:
        """Parse up to one of the ``until`` tags and return the statements and that tag's name."""
        statements = []
        while until or not self._accept("end of template"):
            if self._token.kind == "text":
                statements.append(tree.Emit(tree.Constant(self._advance().text)))
                continue
            if self._accept("{{"):
                statements.append(tree.Emit(self._expression()))
            elif not self._accept("{%"):
                self._refuse(f"expected {until[-1]}")
            elif end_tag := self._accept(*until):
                return tuple(statements), end_tag
            else:
                statements.append(self._statement())
            self._expect("end of tag")
        return tuple(statements), ""

    def _statement(self) -> tree.Statement:
        match self._expect("if", "for", "set", "generation"):
            case "if":
                return self._branch()
            case "for":
                name, _ = self._name(), self._expect("in")
                return tree.Loop(name, self._either(), self._block("endfor")[0])
            case "set":
                name, _ = self._name(), self._expect("=")
                return tree.Assign(name, self._expression())
        return tree.Generation(self._block("endgeneration")[0])

    def _branch(self) -> tree.Branch:
        test = self._expression()
        then, end_tag = self._block("elif", "else", "endif")
        if end_tag == "elif":
            return tree.Branch(test, then, (self._branch(),))
        return tree.Branch(
            test, then, self._block("endif")[0] if end_tag == "else" else ()
        )

    def _block(self, *until: str) -> tuple[tree.Body, str]:
        self._expect("end of tag")
        return self.body(until)

    def _expression(self) -> tree.Expression:
        value = self._either()
        if not self._accept("if"):
            return value
        test = self._either()
        otherwise = self._expression() if self._accept("else") else tree.Constant(None)
        return tree.Conditional(test, value, otherwise)

    def _either(self) -> tree.Expression:
        left = self._both()
        return (
            tree.ShortCircuit(True, left, self._either())
            if self._accept("or")
            else left
        )

    def _both(self) -> tree.Expression:
        left = self._negation()
        return (
            tree.ShortCircuit(False, left, self._both())
            if self._accept("and")
            else left
        )

    def _negation(self) -> tree.Expression:
        return (
            _make_operator_node("not", self._negation())
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> tree.Expression:
        if precedence == len(_PRECEDENCE_LEVELS):
            return self._suffixed()
        left = self._binary(precedence + 1)
        while operator := self._accept(*_PRECEDENCE_LEVELS[precedence]):
            left = _make_operator_node(operator, left, self._binary(precedence + 1))
        if precedence == 0 and self._accept("not"):
            left = _make_operator_node(
                "not", _make_operator_node(self._expect("in"), left, self._binary(1))
            )
        return left

    def _suffixed(self) -> tree.Expression:
        value = self._primary()
        while operator := self._accept(".", "[", "|", "is"):
            if operator == "[":
                value = self._subscript(value)
            elif operator == "|":
                operation = self._allowed(FILTERS, self._name(), "filter")
                arguments = self._items(")") if self._accept("(") else ()
                value = tree.Apply(operation, (value, *arguments))
            elif operator == "is":
                negated = self._accept("not")
                value = tree.Apply(self._allowed(TESTS, self._name(), "test"), (value,))
                value = _make_operator_node("not", value) if negated else value
            elif (name := self._name()) and self._accept("("):
                method = self._allowed(METHODS, name, "method")
                value = tree.Apply(method, (value, *self._items(")")))
            else:
                value = _make_operator_node("item", value, tree.Constant(name))
        return value

    def _subscript(self, value: tree.Expression) -> tree.Expression:
        start = tree.Constant(None) if self._token.text == ":" else self._expression()
        if self._expect("]", ":") == "]":
            return _make_operator_node("item", value, start)
        stop = tree.Constant(None) if self._token.text == "]" else self._expression()
        self._expect("]")
        return _make_operator_node("slice", value, start, stop)

    def _primary(self) -> tree.Expression:
        if self._accept("-"):
            return _make_operator_node("-", tree.Constant(0), self._suffixed())
        if self._accept("["):
            return _make_operator_node("list", *self._items("]"))
        if self._accept("("):
            inner, _ = self._expression(), self._expect(")")
            return inner
        if self._token.kind == "number":
            return tree.Constant(int(self._advance().text))
        if self._token.kind == "string":
            raw_text = self._advance().text[1:-1]
            text = re.sub(
                r"\\(.)", lambda escape: _ESCAPES.get(escape[1], escape[0]), raw_text
            )
            return tree.Constant(text)
        name = self._name()
        if self._accept("("):
            return tree.Apply(
                self._allowed(FUNCTIONS, name, "function"), self._items(")")
            )
        is_literal = name.lower() in _LITERALS
        return (
            tree.Constant(_LITERALS[name.lower()])
            if is_literal
            else tree.Variable(name)
        )

    def _items(self, closing_delimiter: str) -> tuple[tree.Expression, ...]:
        items = []
        while not self._accept(closing_delimiter):
            items.append(self._expression())
            if self._expect(",", closing_delimiter) == closing_delimiter:
                break
        return tuple(items)

    def _name(self) -> str:
        if self._token.kind != "name" or self._token.text.startswith("__"):
            self._refuse("expected a name")
        return self._advance().text

    def _allowed(
        self, allowlist: Mapping[str, Callable], name: str, kind: str
    ) -> Callable:
        if name not in allowlist:
            _raise_syntax_error(
                self._source, self._token.position, f"the {kind} {name} is not allowed"
            )
        return allowlist[name]

    def _accept(self, *candidates: str) -> str | None:
        is_match = (
            self._token.kind in ("name", "sign") and self._token.text in candidates
        )
        return self._advance().text if is_match else None

    def _expect(self, *candidates: str) -> str:
        return self._accept(*candidates) or self._refuse(
            f"expected {' or '.join(candidates)}"
        )

    def _advance(self) -> _Token:
        token, self._token = self._token, next(self._rest, self._token)
        return token

    def _refuse(self, message: str) -> NoReturn:
        _raise_syntax_error(
            self._source,
            self._token.position,
            f"{message}, but found {self._token.text}",
        )
