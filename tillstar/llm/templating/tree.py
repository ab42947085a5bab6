"""Abstract syntax tree (AST) nodes for templates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Apply:
    """A call to an operator, filter, test or function, already resolved against the allowlist."""

    operation: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A conditional expression: ``then if test else otherwise``."""

    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class ShortCircuit:
    """An ``or``/``and`` expression: ``left`` if its truthiness is ``decisive``, else ``right``."""

    decisive: bool
    left: Expression
    right: Expression


@dataclass(frozen=True)
class Emit:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class Branch:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class Loop:
    name: str
    values: Expression
    body: Body


@dataclass(frozen=True)
class Generation:
    """A block whose output the model is trained to generate."""

    body: Body


Expression = Constant | Variable | Apply | Conditional | ShortCircuit
Statement = Emit | Assign | Branch | Loop | Generation
Body = tuple[Statement, ...]
