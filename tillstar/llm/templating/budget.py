"""Resource limits that stop a template from exhausting executor memory or running indefinitely."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from tillstar.llm.templating.operations import (
    FILTERS,
    OPERATORS,
    TESTS,
    TemplateError,
    as_text,
)

_STEPS_PER_CHARACTER = 64
_MIN_INPUT_SIZE = 1 << 14
_MESSAGE_WEIGHT = 256

# These only inspect or index a value, so their cost does not depend on its size.
FREE_OPERATIONS = frozenset(
    {
        *(OPERATORS[name] for name in ("item", "not")),
        *(FILTERS[name] for name in ("default", "first", "last", "length")),
        *TESTS.values(),
    }
)


class StepBudget:
    """Tracks the steps remaining for one render. A step is a loop iteration or a processed character.

    The budget scales with input size, so long conversations are not penalized.
    """

    def __init__(self, *inputs: Any) -> None:
        self._input = _estimate_cost(inputs)
        self._left = _STEPS_PER_CHARACTER * (_MIN_INPUT_SIZE + self._input)

    @contextmanager
    def apart(self, extra_inputs: Sequence) -> Iterator[None]:
        """Run a block with an isolated budget, leaving the outer budget unchanged."""
        saved_steps = self._left
        self._left = _STEPS_PER_CHARACTER * (self._input + _estimate_cost(extra_inputs))
        yield
        self._left = saved_steps

    def spend(self, steps: int) -> None:
        """Deduct ``steps`` and raise ``TemplateError`` if the budget is exceeded."""
        self._left -= steps
        if self._left < 0:
            raise TemplateError(
                "the template does far more work than its input calls for"
            )

    def apply(self, operation: Callable, arguments: Sequence) -> Any:
        """Deduct an operation's cost before running it, so oversized values are never allocated."""
        self.spend(cost(operation, arguments))
        return operation(*arguments)


def cost(operation: Callable, arguments: Sequence) -> int:
    """Estimate how many characters an operation reads or writes, to within a small factor."""
    match arguments:
        case (text, old, new) if operation is FILTERS["replace"]:
            insertion_cost = as_text(text).count(old) * _estimate_cost(new)
        case (values, separator) if operation is FILTERS["join"]:
            insertion_cost = len(values) * _estimate_cost(separator)
        case _:
            insertion_cost = 0
    return _estimate_cost(arguments) + insertion_cost


def _estimate_cost(value: Any) -> int:
    match value:
        case str():
            return 1 + len(value)
        case list() | tuple():
            return 1 + sum(map(_estimate_cost, value))
        case dict():
            return _MESSAGE_WEIGHT + sum(map(_estimate_cost, value.values()))
    return 1
