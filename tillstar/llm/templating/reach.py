"""Static analysis of which messages a template can access in any conversation.

The AST is evaluated with symbolic values (abstract interpretation). These track the message list
through slices and variables, and its indexes through addition and subtraction.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from tillstar.llm.templating import tree
from tillstar.llm.templating.operations import (
    FILTERS,
    LOOP_FIELDS,
    OPERATORS,
    TESTS,
    TemplateError,
)

MAX_CONTEXT_MESSAGES = 64

_PREDICATE_OPERATIONS = {OPERATORS["not"], *TESTS.values()}
_SIGNS = {OPERATORS["+"]: 1, OPERATORS["-"]: -1}


@dataclass
class ContextRequirement:
    """Upper bounds on message access: ``neighbours`` on each side of the current message and ``ends``
    at each end of the conversation. If set, ``obstacle`` explains why these bounds do not hold.
    """

    ends: int = 0
    neighbours: int = 0
    obstacle: str | None = None


@dataclass(frozen=True)
class _SymbolicIndex:
    """An index within ``slack`` of ``pace * current position + k * message count``, for some integer k."""

    pace: int
    slack: int


@dataclass(frozen=True)
class _MessageSlice:
    """A slice of the messages whose bounds are within ``slack`` of either end of the conversation."""

    slack: int
    may_be_other: bool = False


@dataclass(frozen=True)
class _SymbolicLoop:
    over: _MessageSlice | None


# None represents any value that cannot be used to access other messages.
_SymbolicValue = _SymbolicIndex | _MessageSlice | _SymbolicLoop | None
_Scope = dict[str, _SymbolicValue]


def analyze_context(body: tree.Body) -> ContextRequirement:
    """Return the context a template requires. Raises ``TemplateError`` on an unknown loop field."""
    analyzer = _ContextAnalyzer()
    if analyzer.body(body, {"messages": _MessageSlice(0)}) > 1:
        analyzer.refuse("it can loop over the messages more than once")
    if max(analyzer.reach.ends, analyzer.reach.neighbours) > MAX_CONTEXT_MESSAGES:
        analyzer.refuse(f"it looks more than {MAX_CONTEXT_MESSAGES} messages away")
    return analyzer.reach


class _ContextAnalyzer:
    def __init__(self) -> None:
        self.reach = ContextRequirement()

    def refuse(self, reason: str) -> None:
        self.reach.obstacle = self.reach.obstacle or reason

    def body(self, body: tree.Body, scope: _Scope) -> int:
        """Analyze a body and count its possible loops over the messages. Counts above one are inexact."""
        return sum(self._statement(statement, scope) for statement in body)

    def _statement(self, statement: tree.Statement, scope: _Scope) -> int:
        match statement:
            case tree.Emit(value):
                self._use_whole(self._value(value, scope))
            case tree.Assign(name, value):
                scope[name] = self._value(value, scope)
            case tree.Branch(test, then, otherwise):
                self._value(test, scope)
                then_scope, else_scope = dict(scope), dict(scope)
                loop_count = max(
                    self.body(then, then_scope), self.body(otherwise, else_scope)
                )
                for name in then_scope | else_scope:
                    scope[name] = self._either(
                        then_scope.get(name), else_scope.get(name)
                    )
                return loop_count
            case tree.Loop(name, iterable_expr, body):
                iterable = self._value(iterable_expr, scope)
                is_message_loop = isinstance(iterable, _MessageSlice)
                loop_scope = scope | {
                    name: None,
                    "loop": _SymbolicLoop(iterable if is_message_loop else None),
                }
                return is_message_loop + 2 * bool(self.body(body, loop_scope))
            case tree.Generation(body):
                return self.body(body, scope)
        return 0

    def _value(self, expression: tree.Expression, scope: _Scope) -> _SymbolicValue:
        match expression:
            case tree.Constant(int(number)):
                return _SymbolicIndex(0, abs(number))
            case tree.Variable(name):
                return scope.get(name)
            case tree.Conditional(test, then, otherwise):
                self._value(test, scope)
                return self._either(
                    self._value(then, scope), self._value(otherwise, scope)
                )
            case tree.ShortCircuit(is_or, left, right):
                left_value = self._value(left, scope)
                # ``and`` returns its left operand only if that operand is empty.
                ignore_left = isinstance(left_value, _MessageSlice) and not is_or
                return self._either(
                    None if ignore_left else left_value, self._value(right, scope)
                )
            case tree.Apply(_, arguments):
                return self._applied(
                    expression, [self._value(argument, scope) for argument in arguments]
                )
        return None

    def _applied(
        self, call: tree.Apply, values: list[_SymbolicValue]
    ) -> _SymbolicValue:
        operation = call.operation
        match values, call.arguments:
            case [_SymbolicLoop(iterable), _], [_, tree.Constant(field)] if (
                operation is OPERATORS["item"]
            ):
                return self._loop_field(iterable, field)
            case [_MessageSlice() as messages, index], _ if (
                operation is OPERATORS["item"]
            ):
                self._read(messages, index)
            case [_MessageSlice() as messages], _ if operation in (
                FILTERS["first"],
                FILTERS["last"],
            ):
                self._read(messages, _SymbolicIndex(0, 0))
            case [_MessageSlice(slack, may_be_other)], _ if (
                operation is FILTERS["length"]
            ):
                return None if may_be_other else _SymbolicIndex(0, 2 * slack)
            case [_MessageSlice() as messages, *bounds], [_, *bound_exprs] if (
                operation is OPERATORS["slice"]
            ):
                explicit_bounds = [
                    bound
                    for bound, expr in zip(bounds, bound_exprs)
                    if expr != tree.Constant(None)
                ]
                if all(
                    isinstance(bound, _SymbolicIndex) and bound.pace == 0
                    for bound in explicit_bounds
                ):
                    max_offset = max(
                        (bound.slack for bound in explicit_bounds), default=0
                    )
                    return replace(messages, slack=messages.slack + max_offset)
                self.refuse("it slices the messages at no fixed distance from an end")
            case [_SymbolicIndex() as left, _SymbolicIndex() as right], _ if (
                operation in _SIGNS
            ):
                return _SymbolicIndex(
                    left.pace + _SIGNS[operation] * right.pace, left.slack + right.slack
                )
            case [value, *fallback], _ if operation is FILTERS["default"]:
                return self._either(value, next(iter(fallback), None))
            case _ if operation not in _PREDICATE_OPERATIONS:
                for value in values:
                    self._use_whole(value)
        return None

    def _loop_field(
        self, iterable: _MessageSlice | None, field: object
    ) -> _SymbolicValue:
        if not isinstance(field, str) or field not in LOOP_FIELDS:
            raise TemplateError(f"a loop has no field {field}")
        if iterable is None:
            return None
        if field in ("previtem", "nextitem"):
            self.reach.neighbours = max(self.reach.neighbours, 1)
        numeric_fields = {
            "index0": _SymbolicIndex(1, iterable.slack),
            "index": _SymbolicIndex(1, iterable.slack + 1),
            "revindex0": _SymbolicIndex(-1, iterable.slack + 1),
            "revindex": _SymbolicIndex(-1, iterable.slack),
            "length": _SymbolicIndex(0, 2 * iterable.slack),
        }
        return None if iterable.may_be_other else numeric_fields.get(field)

    def _read(self, messages: _MessageSlice, index: _SymbolicValue) -> None:
        if not isinstance(index, _SymbolicIndex) or index.pace not in (0, 1):
            return self.refuse(
                "it picks a message that is near neither the current one nor an end"
            )
        distance = messages.slack + index.slack
        # Negative indexes wrap around, so a neighbour can also be at the opposite end.
        self.reach.ends = max(self.reach.ends, distance + 1 - index.pace)
        self.reach.neighbours = max(self.reach.neighbours, distance * index.pace)

    def _use_whole(self, value: _SymbolicValue) -> None:
        if isinstance(value, _MessageSlice | _SymbolicLoop):
            self.refuse("it uses the messages or a loop as a single value")

    def _either(self, left: _SymbolicValue, right: _SymbolicValue) -> _SymbolicValue:
        match left, right:
            case _ if left == right:
                return left
            case (_SymbolicLoop() as loop, _) | (_, _SymbolicLoop() as loop):
                self._use_whole(loop)
            case _SymbolicIndex(), _SymbolicIndex() if left.pace == right.pace:
                return _SymbolicIndex(left.pace, max(left.slack, right.slack))
            case _MessageSlice(), _MessageSlice():
                may_be_other = left.may_be_other or right.may_be_other
                return _MessageSlice(max(left.slack, right.slack), may_be_other)
            case (_MessageSlice(slack), _) | (_, _MessageSlice(slack)):
                return _MessageSlice(slack, may_be_other=True)
        return None
