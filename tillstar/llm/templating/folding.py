"""Constant folding: evaluate conversation-independent expressions once, at compile time."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any

from tillstar.llm.templating import tree
from tillstar.llm.templating.budget import cost
from tillstar.llm.templating.operations import EVALUATION_ERRORS, as_text

# More expensive operations are deferred to render time, where the step budget applies.
_MAX_FOLDING_STEPS = 1 << 14


def fold(body: tree.Body, constants: Mapping[str, Any]) -> tree.Body:
    """Return an equivalent body with constants inlined, dead branches removed and adjacent text merged."""
    return _fold_body(body, dict(constants))


def _fold_body(body: tree.Body, constants: dict[str, Any]) -> tree.Body:
    """Fold a body, updating ``constants`` in place to the values statically known after it runs."""
    folded: list[tree.Statement] = []
    for statement in (
        result for original in body for result in _statement(original, constants)
    ):
        match folded[-1:], statement:
            case _, tree.Emit(tree.Constant("")):
                pass
            case [tree.Emit(tree.Constant(prev_text))], tree.Emit(tree.Constant(text)):
                folded[-1] = tree.Emit(tree.Constant(prev_text + text))
            case _:
                folded.append(statement)
    return tuple(folded)


def _statement(statement: tree.Statement, constants: dict[str, Any]) -> tree.Body:
    match statement:
        case tree.Emit(value):
            value = _expression(value, constants)
            is_constant = isinstance(value, tree.Constant)
            return (
                tree.Emit(
                    tree.Constant(as_text(value.value)) if is_constant else value
                ),
            )
        case tree.Assign(name, value):
            value = _expression(value, constants)
            constants.pop(name, None)
            if isinstance(value, tree.Constant):
                constants[name] = value.value
            return (tree.Assign(name, value),)
        case tree.Branch(test, then, otherwise):
            test = _expression(test, constants)
            if isinstance(test, tree.Constant):
                return _fold_body(then if test.value else otherwise, constants)
            branch = tree.Branch(
                test, fold(then, constants), fold(otherwise, constants)
            )
            for name in _iter_assigned_names((branch,)):
                constants.pop(name, None)
            return (branch,)
        case tree.Loop(name, iterable, body):
            # Each iteration has its own scope, so assignments do not outlive it.
            loop_constants = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return (
                tree.Loop(
                    name, _expression(iterable, constants), fold(body, loop_constants)
                ),
            )
    return (tree.Generation(_fold_body(statement.body, constants)),)


def _expression(
    expression: tree.Expression, constants: Mapping[str, Any]
) -> tree.Expression:
    match expression:
        case tree.Variable(name) if name in constants:
            return tree.Constant(constants[name])
        case tree.Apply(operation, arguments):
            arguments = tuple(
                _expression(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, tree.Constant) for argument in arguments):
                values = [argument.value for argument in arguments]
                # Defer errors to render time, since this expression may never be reached.
                with suppress(*EVALUATION_ERRORS):
                    if cost(operation, values) <= _MAX_FOLDING_STEPS:
                        return tree.Constant(operation(*values))
            return tree.Apply(operation, arguments)
        case tree.Conditional(test, then, otherwise):
            test, then, otherwise = (
                _expression(node, constants) for node in (test, then, otherwise)
            )
            if isinstance(test, tree.Constant):
                return then if test.value else otherwise
            return tree.Conditional(test, then, otherwise)
        case tree.ShortCircuit(is_or, left, right):
            left = _expression(left, constants)
            right = _expression(right, constants)
            if isinstance(left, tree.Constant):
                return left if bool(left.value) is is_or else right
            return tree.ShortCircuit(is_or, left, right)
    return expression


def _iter_assigned_names(body: tree.Body) -> Iterator[str]:
    for statement in body:
        match statement:
            case tree.Assign(name, _):
                yield name
            case tree.Branch(_, then, otherwise):
                yield from _iter_assigned_names(then + otherwise)
            case tree.Generation(inner_body):
                yield from _iter_assigned_names(inner_body)
