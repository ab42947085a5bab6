"""Compile an AST into nested Python closures, so rendering does not need to traverse the tree."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from tillstar.llm.templating.budget import FREE_OPERATIONS, StepBudget
from tillstar.llm.templating.folding import fold
from tillstar.llm.templating.operations import (
    EVALUATION_ERRORS,
    Excerpt,
    LoopContext,
    TemplateError,
    as_text,
)
from tillstar.llm.templating.reach import ContextRequirement, analyze_context
from tillstar.llm.templating.syntax import parse
from tillstar.llm.templating.tree import (
    Apply,
    Assign,
    Body,
    Branch,
    Conditional,
    Emit,
    Expression,
    Loop,
    ShortCircuit,
    Statement,
    Variable,
)

Scope = dict[str, Any]
# Not a valid identifier, so templates cannot reference it.
_BUDGET_KEY = "(budget)"


class RenderResult(NamedTuple):
    """Rendered text and the ``(start, end)`` code point offsets of each generation block."""

    text: str
    spans: list[tuple[int, int]]


class OutputTooLongError(Exception):
    """Raised when the rendered output exceeds the caller's character limit."""


class _OutputBuffer:
    """Accumulates rendered text. Writes are dropped while ``muted``, as they belong to another excerpt."""

    def __init__(
        self,
        budget: StepBudget,
        required_context: ContextRequirement,
        max_chars: float,
        opens: bool,
        closes: bool,
    ) -> None:
        self.budget = budget
        self.reach = required_context
        self.room = max_chars
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = self.excerpt_loops = 0
        self.muted = not opens
        self.closes = closes
        self.generating = False

    def write(self, text: str) -> None:
        self.budget.spend(len(text))
        if not self.muted:
            self.pieces.append(text)
            self.length += len(text)
            if self.length > self.room:
                raise OutputTooLongError


RenderStep = Callable[[Scope, _OutputBuffer], None]


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Callable[..., RenderResult]:
    """Compile a template to a function that renders ``messages``, with ``constants`` as extra variables.

    Concatenating a conversation's rendered excerpts gives the full output. Text before the loop over
    the messages (or a slice of them) goes to the first excerpt, and text after it goes to the last.

    Output is never truncated. Exceeding the ``StepBudget`` raises ``TemplateError``, and exceeding
    ``max_chars`` raises ``OutputTooLongError``. Each message in an excerpt has its own budget, so
    budget enforcement does not depend on where the conversation is split.
    """
    constants = dict(constants or {})
    run, required_context = _compile_source(source, constants)

    def render(
        messages: Sequence[Mapping] | Excerpt, max_chars: float = math.inf
    ) -> RenderResult:
        is_excerpt = isinstance(messages, Excerpt)
        output = _OutputBuffer(
            StepBudget(
                source,
                constants,
                messages.ends(required_context.ends) if is_excerpt else messages,
            ),
            required_context,
            max_chars,
            opens=not is_excerpt or messages.offset == 0,
            closes=not is_excerpt or messages.end == messages.total,
        )
        try:
            run({**constants, "messages": messages, _BUDGET_KEY: output.budget}, output)
        except EVALUATION_ERRORS as error:
            raise TemplateError(str(error)) from error
        if output.excerpt_loops > 1:
            raise TemplateError(
                "to render in parts, a template may loop over the messages once"
            )
        return RenderResult("".join(output.pieces), output.spans)

    return render


def get_required_context(
    source: str, constants: Mapping[str, Any] | None = None
) -> ContextRequirement:
    """Return the context each excerpt needs. Raises ``TemplateError`` if excerpts are unsupported."""
    _, required_context = _compile_source(source, constants or {})
    if required_context.obstacle:
        raise TemplateError(
            f"the template cannot be rendered in parts: {required_context.obstacle}"
        )
    return required_context


def _compile_source(
    source: str, constants: Mapping[str, Any]
) -> tuple[RenderStep, ContextRequirement]:
    try:
        body = fold(parse(source), constants)
        return _compile_body(body), analyze_context(body)
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error


def _compile_body(body: Body) -> RenderStep:
    steps = [_statement(statement) for statement in body]

    def run(scope: Scope, output: _OutputBuffer) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run


def _statement(statement: Statement) -> RenderStep:
    match statement:
        case Emit(expression):
            evaluate = _expression(expression)
            return lambda scope, output: output.write(as_text(evaluate(scope)))
        case Assign(name, expression):
            evaluate = _expression(expression)
            return lambda scope, _: scope.update({name: evaluate(scope)})
        case Branch(condition, then_body, else_body):
            test = _expression(condition)
            then = _compile_body(then_body)
            otherwise = _compile_body(else_body)
            return lambda scope, output: (then if test(scope) else otherwise)(
                scope, output
            )
        case Loop(name, iterable, body):
            return _compile_loop(name, _expression(iterable), _compile_body(body))
    return _compile_generation(_compile_body(statement.body))


def _compile_loop(
    name: str, evaluate_iterable: Callable[[Scope], Any], body: RenderStep
) -> RenderStep:
    def run_iteration(
        values: Sequence | Excerpt, index: int, scope: Scope, output: _OutputBuffer
    ) -> None:
        body({**scope, name: values[index], "loop": LoopContext(values, index)}, output)

    def run(scope: Scope, output: _OutputBuffer) -> None:
        values = evaluate_iterable(scope)
        if isinstance(values, Excerpt):
            output.muted, output.excerpt_loops = False, output.excerpt_loops + 1
            for index in values.own_indexes:
                with output.budget.apart(values.around(index, output.reach.neighbours)):
                    run_iteration(values, index, scope, output)
            output.muted = not output.closes
        elif values:
            output.budget.spend(len(values))
            items = list(values)
            for index in range(len(items)):
                run_iteration(items, index, scope, output)

    return run


def _compile_generation(body: RenderStep) -> RenderStep:
    def run(scope: Scope, output: _OutputBuffer) -> None:
        start, is_nested, output.generating = output.length, output.generating, True
        body(scope, output)
        output.generating = is_nested
        if not is_nested and (output.length > start or not output.muted):
            output.spans.append((start, output.length))

    return run


def _expression(expression: Expression) -> Callable[[Scope], Any]:
    match expression:
        case Variable(name):
            return lambda scope: scope.get(name)
        case Apply(operation, (left_expr, right_expr)) if operation in FREE_OPERATIONS:
            left, right = _expression(left_expr), _expression(right_expr)
            return lambda scope: operation(left(scope), right(scope))
        case Apply(operation, arguments):
            compiled_args = [_expression(argument) for argument in arguments]
            if operation in FREE_OPERATIONS:
                return lambda scope: operation(*(arg(scope) for arg in compiled_args))
            return lambda scope: scope[_BUDGET_KEY].apply(
                operation, [arg(scope) for arg in compiled_args]
            )
        case Conditional(condition, then_expr, else_expr):
            test, then, otherwise = map(_expression, (condition, then_expr, else_expr))
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case ShortCircuit(is_or, left_expr, right_expr):
            left, right = _expression(left_expr), _expression(right_expr)
            return lambda scope: (
                value if bool(value := left(scope)) is is_or else right(scope)
            )
    constant = expression.value
    return lambda _: constant
