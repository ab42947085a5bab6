"""Tests for turn repair, using synthetic and deliberately malformed conversations."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tests.building import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tillstar.llm import queries, rank_convergence
from tillstar.llm.repair_audit import audit_repairs
from tillstar.llm.storage import read_table
from tillstar.llm.turn_repair import ChunkingConfig, plan_repairs, apply_repairs
from tillstar.llm.turn_viterbi import EditCosts

WELL_FORMED = re.compile("(s?(ua)+)?")
WHITESPACE = " \t\n\x0b\x0c\r"


def find_faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        last_char = text.rstrip(WHITESPACE)[-1:]
        conditions = [not last_char, (role, text) in seen, last_char not in ".!?", True]
        faults.append(["blank", "duplicate", "truncated", None][conditions.index(True)])
        seen.add((role, text))
    return faults


def get_edit_candidates(turn, fault, costs):
    """Return the possible edits for a turn as (cost, edit code, resulting turns) tuples."""
    penalty = costs.truncated * (fault == "truncated")
    edits = [(costs.delete, "D", ())]
    if fault not in ("blank", "duplicate"):
        edits.append((penalty, "K", (turn,)))
        edits += [
            (costs.rerole + penalty, "R", ((role, turn[1]),))
            for role in ("user", "assistant")
        ]
    return edits


def get_insertion_candidates(costs):
    sequences = (
        seq
        for length in range(3)
        for seq in product(("user", "assistant"), repeat=length)
    )
    return [
        (costs.insert * len(seq), "I" * len(seq), tuple((r, "") for r in seq))
        for seq in sequences
    ]


def get_role_initials(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def find_min_cost_repair(turns, costs):
    """Find the lowest-cost repair by forward search, keeping only the best plan per end state."""
    plans, stages = [(0, "", ())], [get_insertion_candidates(costs)]
    for turn, fault in zip(turns, find_faults(turns)):
        stages += [
            get_edit_candidates(turn, fault, costs),
            get_insertion_candidates(costs),
        ]
    for stage in stages:
        plans_by_state = defaultdict(list)
        for plan, step in product(plans, stage):
            extended_plan = tuple(acc + delta for acc, delta in zip(plan, step))
            if re.fullmatch("s?(ua)*u?", roles := get_role_initials(extended_plan[2])):
                plans_by_state[roles[-1:], len(extended_plan[1])].append(extended_plan)
        best_plans = sorted(map(min, plans_by_state.values()))
        plans = [
            plan
            for plan in best_plans
            if plan[0] <= best_plans[0][0] + 4 * costs.insert
        ]
    return min(
        plan for plan in plans if WELL_FORMED.fullmatch(get_role_initials(plan[2]))
    )


def brute_force_repair(rows, costs=EditCosts()):
    """Return the expected audit for each conversation and a multiset of all repaired turns."""
    conversations = defaultdict(list)
    audits = {}
    repaired = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (-math.inf if turn is None else turn, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns = [turn[1:] for turn in sorted(conv_rows)]
        turn_numbers = {turn for turn, _, _ in conv_rows} - {-math.inf}
        faults, (cost, audit, output_turns) = Counter(
            find_faults(turns)
        ), find_min_cost_repair(turns, costs)
        audits[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(faults[name] for name in ("blank", "duplicate", "truncated")),
            sum(
                a + b not in ("su", "ua", "au")
                for a, b in pairwise(get_role_initials(turns))
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, output_turns)).encode()).hexdigest(),
        )
        repaired += [
            (conv_id, turn_number, *turn)
            for turn_number, turn in enumerate(output_turns)
        ]
    return audits, Counter(repaired)


def make_conversations_df(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def index_by_conversation(audits_df):
    rows = audits_df.collect()
    assert len(rows) == len({row.conv_id for row in rows})
    return {conv_id: tuple(rest) for conv_id, *rest in rows}


def generate_random_turns(seed, lengths):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    faulty_texts = [*EDGE_CASE_TEXTS, *["Again?", "Cut off in"] * 10]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, turn - 1, -turn]),
            rng.choice(roles),
            f"Said {turn}!\n" if rng.random() < 0.7 else rng.choice(faulty_texts),
        )
        for conv_id, length in zip([None, *range(len(lengths))], lengths)
        for turn in range(length)
    ]


def test_known_conversations_produce_expected_edits_and_costs(spark):
    cases = {
        "KKK": [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")],
        "KR": [("user", "Why?"), ("user", "So.")],
        "D": [("user", "Why?")],
        "DKK": [("user", "Hello."), ("user", "Why?"), ("assistant", "So.")],
        "DD": [("user", "Why?"), ("assistant", "It is bec")],
        "KDDK": [
            ("user", "Why?"),
            ("user", "Why?"),
            ("assistant", " "),
            ("assistant", "So."),
        ],
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(cases.values())
        for i, turn in enumerate(turns)
    ]
    audits = (
        audit_repairs(plan_repairs(make_conversations_df(spark, rows)))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.audit, row.cost) for row in audits] == list(
        zip(cases, [0, 1, 2, 2, 4, 4])
    )


@pytest.mark.parametrize(
    "costs, chunking",
    [
        (EditCosts(), ChunkingConfig()),
        (EditCosts(), ChunkingConfig(turns=4)),
        (
            EditCosts(rerole=4, delete=5, insert=2, truncated=1),
            ChunkingConfig(3, 90, fix_up_passes=1),
        ),
    ],
)
def test_malformed_conversations_match_brute_force_for_any_chunking(
    spark, costs, chunking
):
    rows = generate_random_turns(1, [30, 60, *list(range(1, 10)) * 20])
    rows += [
        *rows[::17],
        (500, 0, "user", generate_text(1, 50_000)),
        (500, 2**40, "assistant", "Yes."),
    ]
    plans = plan_repairs(
        with_conflicting_columns(make_conversations_df(spark, rows)), costs, chunking
    )
    expected_audits, expected_turns = brute_force_repair(rows, costs)
    assert index_by_conversation(audit_repairs(plans)) == expected_audits
    assert to_multiset(apply_repairs(plans)) == expected_turns


def test_fix_up_passes_suffice_when_chunks_converge(spark, monkeypatch):
    monkeypatch.setattr(rank_convergence, "_doubled_starts", None)
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(200) if i % 23
    ]
    plans = plan_repairs(
        make_conversations_df(spark, rows), chunking=ChunkingConfig(turns=16)
    )
    assert index_by_conversation(audit_repairs(plans)) == brute_force_repair(rows)[0]


def test_heavily_duplicated_row_is_chunked_even_without_convergence(spark):
    rows = [
        (1, 0, "user", "Why?"),
        *[(1, 1, "user", "Why?")] * 2000,
        (1, 2, "assistant", "So."),
    ]
    plans = plan_repairs(
        make_conversations_df(spark, rows),
        chunking=ChunkingConfig(turns=64, fix_up_passes=1),
    )
    assert max(len(plan.edits) for plan in plans.collect()) == 64
    assert audit_repairs(plans).first().audit == f"K{'D' * 2000}K"


def test_empty_input_has_no_plans_and_missing_conversations_get_zero_counts(spark):
    plans = plan_repairs(make_conversations_df(spark, []))
    assert audit_repairs(plans).isEmpty() and apply_repairs(plans).isEmpty()
    expected_ids = make_df(spark, [(7,), (7,), (None,)], "conv_id long")
    empty_audit = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert index_by_conversation(audit_repairs(plans, expected_ids)) == {
        7: empty_audit,
        None: empty_audit,
    }


def test_sample_data_matches_brute_force(spark, tiny_folder):
    expected_audits, expected_turns = brute_force_repair(
        read_table(spark, tiny_folder, "conversations").collect()
    )
    assert (
        index_by_conversation(queries.repair_report(spark, tiny_folder))
        == expected_audits
    )
    assert (
        to_multiset(queries.repaired_conversations(spark, tiny_folder))
        == expected_turns
    )
