"""Allowlisted template operations. Undefined values are represented as ``None``."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or rejects a conversation."""


@dataclass(frozen=True)
class Excerpt:
    """Consecutive messages from a conversation that is too long to render at once.

    Length, indexing and slicing behave as on the full list of ``total`` messages. Messages outside
    the excerpt are only readable if they are in ``context``, which is keyed by absolute position.
    """

    messages: Sequence[Mapping]
    offset: int
    total: int
    context: Mapping[int, Mapping]
    sliced_to: range | None = None

    @property
    def end(self) -> int:
        """The exclusive end position of this excerpt in the conversation."""
        return self.offset + len(self.messages)

    @property
    def own_indexes(self) -> range:
        """The indexes of this excerpt's messages, relative to the current slice."""
        start = self._places.start
        stop = self._places.stop
        return range(max(self.offset, start) - start, min(self.end, stop) - start)

    def around(self, index: int, radius: int) -> list[Mapping | None]:
        """Return the message at ``index`` and ``radius`` messages on each side of it."""
        center = self._places[index]
        return [
            self._at(position)
            for position in range(center - radius, center + radius + 1)
        ]

    def ends(self, count: int) -> list[Mapping | None]:
        """Return the first and last ``count`` messages of the full conversation."""
        positions = range(self.total)
        return [
            self._at(position)
            for position in {*positions[:count], *positions[::-1][:count]}
        ]

    def halves(self) -> tuple[Excerpt, Excerpt]:
        """Split this excerpt in half. Both halves can read every message that this one can."""
        midpoint = len(self.messages) // 2
        context = {**self.context, **dict(enumerate(self.messages, self.offset))}
        return (
            Excerpt(self.messages[:midpoint], self.offset, self.total, context),
            Excerpt(
                self.messages[midpoint:], self.offset + midpoint, self.total, context
            ),
        )

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int | slice) -> Mapping | Excerpt:
        position = self._places[index]
        if isinstance(position, range):
            return Excerpt(
                self.messages, self.offset, self.total, self.context, position
            )
        if (message := self._at(position)) is not None:
            return message
        raise TemplateError(
            "the template reads messages outside this part of a long conversation"
        )

    def _at(self, position: int) -> Mapping | None:
        if self.offset <= position < self.end:
            return self.messages[position - self.offset]
        return self.context.get(position)

    @property
    def _places(self) -> range:
        return range(self.total) if self.sliced_to is None else self.sliced_to


class LoopContext:
    """The template's ``loop`` variable. Its fields are computed lazily."""

    def __init__(self, values: Sequence | Excerpt, index: int) -> None:
        self.values, self.index = values, index

    def __repr__(self) -> str:
        return "loop"


LOOP_FIELDS: dict[str, Callable[[Sequence, int], Any]] = {
    "index0": lambda values, index: index,
    "index": lambda values, index: index + 1,
    "revindex0": lambda values, index: len(values) - index - 1,
    "revindex": lambda values, index: len(values) - index,
    "first": lambda values, index: index == 0,
    "last": lambda values, index: index == len(values) - 1,
    "length": lambda values, index: len(values),
    "previtem": lambda values, index: values[index - 1] if index else None,
    "nextitem": lambda values, index: _get_item(values, index + 1),
}


def as_text(value: Any) -> str:
    """Convert a value to output text. ``None`` renders as an empty string."""
    if isinstance(value, Excerpt):
        raise TemplateError(
            "a part of a long conversation cannot be printed as a whole"
        )
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, LoopContext):
        return LOOP_FIELDS[key](container.values, container.index)
    if isinstance(container, list | str | Excerpt) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


def _numeric_only(operation: Callable) -> Callable:
    """Require 64-bit integer operands, which blocks string repetition (``*``) and formatting (``%``)."""

    def wrapper(left: Any, right: Any) -> Any:
        if not all(
            isinstance(value, int) and abs(value) < 1 << 63 for value in (left, right)
        ):
            raise TemplateError("arithmetic needs whole numbers of at most 64 bits")
        return operation(left, right)

    return wrapper


def _raise_exception(message: Any) -> None:
    raise TemplateError(as_text(message))


OPERATORS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: container is not None and item in container,
    "not": operator.not_,
    "+": operator.add,
    "-": _numeric_only(operator.sub),
    "~": lambda left, right: as_text(left) + as_text(right),
    "*": _numeric_only(operator.mul),
    "//": _numeric_only(operator.floordiv),
    "%": _numeric_only(operator.mod),
    "item": _get_item,
    "slice": lambda values, start, stop: values[start:stop],
    "list": lambda *items: list(items),
}
FILTERS: dict[str, Callable] = {
    "capitalize": lambda value: as_text(value).capitalize(),
    "default": lambda value, fallback="": fallback if value is None else value,
    "first": lambda values: _get_item(values, 0),
    "join": lambda values, separator="": as_text(separator).join(map(as_text, values)),
    "last": lambda values: _get_item(values, -1),
    "length": lambda values: len(values or ()),
    "lower": lambda value: as_text(value).lower(),
    "replace": lambda value, old, new: as_text(value).replace(old, new),
    "string": as_text,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: as_text(value).strip(),
    "upper": lambda value: as_text(value).upper(),
}
METHODS: dict[str, Callable] = {
    name: getattr(str, name)
    for name in (
        "endswith",
        "lower",
        "lstrip",
        "rstrip",
        "split",
        "startswith",
        "strip",
        "upper",
    )
}
TESTS: dict[str, Callable] = {
    "defined": lambda value: value is not None,
    "undefined": lambda value: value is None,
    "none": lambda value: value is None,
    "string": lambda value: isinstance(value, str),
    "even": lambda value: OPERATORS["%"](value, 2) == 0,
    "odd": lambda value: OPERATORS["%"](value, 2) == 1,
}
FUNCTIONS: dict[str, Callable] = {"raise_exception": _raise_exception}

# Exceptions that operations raise when a template passes invalid arguments.
EVALUATION_ERRORS = (
    TypeError,
    ValueError,
    LookupError,
    ArithmeticError,
    RecursionError,
)
