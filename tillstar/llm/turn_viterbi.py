"""Viterbi search for minimum-cost role sequence repairs, vectorized over chunks of turns.

The initials of a valid role sequence match ``(s?(ua)+)?``, which a four-state automaton accepts.
The recurrence runs backward so that the trace can run forward, choosing at each step the
alphabetically first edit code that lies on a minimum-cost path.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
INFINITE_COST = 1 << 60

EDIT_CODES = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(4)
# A turn's symbol is the index of its role initial (0 if unknown) plus at most one of the two flags.
ROLE_INITIALS = "?sua"
TRUNCATED, UNUSABLE = 4, 8
# End-of-conversation sentinel. It can only be kept in an accepting state, at zero cost.
END_SYMBOL = 12

# Next state for the role expected in each state. Inserted and relabeled turns take that role.
_EXPECTED_NEXT_STATE = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type, plus the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("every edit must cost something")


class EditTrace(NamedTuple):
    """Flattened edits for all chunks: each edit's type, cost, turn index within its chunk and
    resulting state. ``counts`` and ``exits`` hold each chunk's edit count and final state.
    """

    counts: np.ndarray
    edits: np.ndarray
    costs: np.ndarray
    turns: np.ndarray
    states: np.ndarray
    exits: np.ndarray


class Lattice:
    """The minimum remaining cost from every turn and state, given each chunk's end costs."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        end_costs: np.ndarray,
        costs: EditCosts,
    ) -> None:
        self._prices, self._targets = _build_transition_tables(costs)
        self._symbols = symbols
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        # A chunk with n turns has n + 1 cost vectors.
        self._firsts = self._starts + np.arange(len(self._lengths))
        self._onward = np.empty(
            (len(symbols) + len(self._lengths), len(STATES)), np.int64
        )
        self._onward[self._firsts + self._lengths] = end_costs
        for turn in reversed(range(self._lengths.max(initial=0))):
            chunks = np.flatnonzero(self._lengths > turn)
            symbol = symbols[self._starts[chunks] + turn]
            position = self._firsts[chunks] + turn
            next_costs = self._onward[
                position[:, None, None] + 1, self._targets[symbol]
            ]
            min_costs = np.delete(
                self._prices[symbol] + next_costs, _INSERT, axis=2
            ).min(axis=2)
            # Two passes suffice: a third consecutive insertion reaches the same state as the first.
            for _ in range(2):
                min_costs = np.minimum(
                    min_costs, costs.insert + min_costs[:, _EXPECTED_NEXT_STATE]
                )
            self._onward[position] = min_costs.clip(max=INFINITE_COST)

    @property
    def start_costs(self) -> np.ndarray:
        """The minimum cost from each state at the start of each chunk."""
        return self._onward[self._firsts]

    def trace(self, entry_states: np.ndarray) -> EditTrace:
        """Trace the minimum-cost edit path from each chunk's entry state."""
        states = entry_states.astype(np.int64)
        turns = np.zeros(len(entry_states), np.int64)
        consumes_turn = np.arange(len(EDIT_CODES)) != _INSERT
        steps = [np.zeros((5, 0), np.int64)]
        while len(chunks := np.flatnonzero(turns < self._lengths)):
            turn, state = turns[chunks], states[chunks]
            symbol = self._symbols[self._starts[chunks] + turn]
            position = self._firsts[chunks] + turn
            next_costs = self._onward[
                position[:, None] + consumes_turn, self._targets[symbol, state]
            ]
            edit = (self._prices[symbol, state] + next_costs).argmin(axis=1)
            states[chunks] = self._targets[symbol, state, edit]
            turns[chunks] += consumes_turn[edit]
            step = np.stack(
                [chunks, edit, self._prices[symbol, state, edit], turn, states[chunks]]
            )
            steps.append(step[:, (symbol != END_SYMBOL) | (edit == _INSERT)])
        all_steps = np.concatenate(steps, axis=1)
        chunks, *edit_fields = all_steps[:, np.argsort(all_steps[0], kind="stable")]
        return EditTrace(
            np.bincount(chunks, minlength=len(entry_states)), *edit_fields, states
        )


def _build_transition_tables(costs: EditCosts) -> tuple[np.ndarray, np.ndarray]:
    """Build the cost and next-state tables, indexed by symbol, state and edit."""
    cost_table = np.full((END_SYMBOL + 1, len(STATES), len(EDIT_CODES)), INFINITE_COST)
    next_states = np.broadcast_to(
        _EXPECTED_NEXT_STATE[:, None], cost_table.shape
    ).copy()
    next_states[:, :, _DELETE] = STATES
    cost_table[:END_SYMBOL, :, _DELETE], cost_table[:, :, _INSERT] = (
        costs.delete,
        costs.insert,
    )
    cost_table[END_SYMBOL, [START, AFTER_ASSISTANT], _KEEP] = 0
    for flag, penalty in ((0, 0), (TRUNCATED, costs.truncated)):
        system, user, assistant = (
            flag + ROLE_INITIALS.index(initial) for initial in "sua"
        )
        cost_table[flag : flag + len(ROLE_INITIALS), :, _REROLE] = (
            costs.rerole + penalty
        )
        cost_table[system, START, _KEEP], next_states[system, START, _KEEP] = (
            penalty,
            AFTER_SYSTEM,
        )
        cost_table[user, _EXPECTED_NEXT_STATE == AFTER_USER, _KEEP] = penalty
        cost_table[assistant, AFTER_USER, _KEEP] = penalty
    return cost_table, next_states
