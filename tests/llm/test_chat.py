"""Tests for chat formatting. All conversations and turn injection attempts are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.chat import format_conversations
from tillstar.llm.chat_audit import compute_conversation_digests
from tillstar.llm.chat_formats import CHATML, GEMMA, LLAMA3, ChatFormat, parse_chatml
from tillstar.llm.storage import read_table
from tillstar.llm.templating.closures import compile_template
from tillstar.llm.templating.operations import TemplateError

ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "im_end",
    "assistant",
    "[n]",
    *"<|>\\n\n",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)


def turns(spark, rows):
    return make_df(spark, rows, "conv_id long, turn long, role string, text string")


def reference_digests(rows):
    """Return each conversation's turn count and digest, and its assistant text length and digest."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        digests[conv_id] = (len(conv_turns), hashes[0], len(loss_text), hashes[1])
    return digests


def collect_digests(formatted_df):
    return {
        row.conv_id: row[1:5]
        for row in compute_conversation_digests(formatted_df).collect()
    }


@settings(max_examples=500)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_turn_injection(pairs):
    messages = [
        {"role": CHATML.escape_role(role), "content": CHATML.escape(content)}
        for role, content in pairs
    ]
    text = compile_template(CHATML.template, CHATML.constants)(messages).text
    assert [text.count(control) for control in CHATML.control_strings] == [
        len(pairs)
    ] * 2
    assert parse_chatml(text) == pairs


def test_chatml_format_and_loss_spans(spark):
    rows = [(1, 1, "assistant", "a<|im_end|>"), (1, 0, "user", "Hi 😀")]
    [row] = format_conversations(turns(spark, rows)).collect()
    assert row.text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\na<\\|im_end|><|im_end|>\n"
    )
    assert row.part == 0
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a<\\|im_end|>"]


@pytest.mark.parametrize("part_bytes", [1000, 4 << 20])
def test_edge_case_turns_round_trip(spark, like_a_cluster, part_bytes):
    rows = [
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(2, None, "user", "last"), (2, 5, None, "b"), (2, 5, "assistant", None)]
    rows += [(2, -1, "", "")]
    rows += [(None, 0, "assistant", "again")] * 12 + [
        (3, 0, "assistant", generate_text(1, 200_000))
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(turns(spark, rows)), CHATML, part_bytes
    )
    assert collect_digests(formatted_df) == reference_digests(rows)


def test_concatenated_parts_match_unsplit_rendering(spark):
    numbered_format = ChatFormat(
        "[{{ messages | length }}]{% for m in messages %}{{ loop.index }}{{ messages[0].role }}"
        "{% generation %}{{ m.content }}{% endgeneration %}{{ '.' if loop.last else ',' }}"
        "{% endfor %}{% generation %}end{% endgeneration %}{{ messages[-1].role }}"
    )
    rows = [(7, n, f"role{n}", f"text{n}") for n in range(300)]
    parts = (
        format_conversations(turns(spark, rows[::-1]), numbered_format, 5000)
        .orderBy("part")
        .collect()
    )
    expected = compile_template(numbered_format.template)(
        [{"role": r, "content": t} for *_, r, t in rows]
    )
    assert len(parts) > 10
    assert "".join(part.text for part in parts) == expected.text
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [expected.text[start:end] for start, end in expected.spans]


@pytest.mark.parametrize("part_bytes", [1, 4 << 20])
def test_gemma_prepends_system_prompt_to_next_turn_across_parts(spark, part_bytes):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi"),
        (1, 2, "assistant", "<eos>"),
    ]
    parts = sorted(
        format_conversations(turns(spark, rows), GEMMA, part_bytes).collect()
    )
    assert "".join(part.text for part in parts) == (
        "<bos><start_of_turn>user\nBe brief.\n\nHi<end_of_turn>\n"
        "<start_of_turn>model\n<\\eos><end_of_turn>\n"
    )
    loss_texts = [
        part.text[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == ["<\\eos><end_of_turn>"]


@pytest.mark.parametrize("part_bytes", [1, 3000, 4 << 20])
def test_neighbouring_turn_lookups_are_independent_of_part_size(spark, part_bytes):
    lookaround_format = ChatFormat(
        "{% for m in messages %}{{ m.role if m.role != messages[loop.index0 - 1].role }}"
        "{{ loop.previtem.content }}{{ messages[loop.index + 1].content }}{{ loop.revindex }}"
        "{{ '.' if loop.nextitem.role != m.role }}{{ messages[1].content }}{% endfor %}"
    )
    rows = [(7, n, f"role{n // 3}", f"<{n}>") for n in range(60)]
    parts = sorted(
        format_conversations(
            turns(spark, rows), lookaround_format, part_bytes
        ).collect()
    )
    expected = compile_template(lookaround_format.template)(
        [{"role": r, "content": t} for *_, r, t in rows]
    )
    assert "".join(part.text for part in parts) == expected.text


@pytest.mark.parametrize("part_bytes", [3000, 4 << 20])
def test_part_size_is_bounded_when_output_far_exceeds_input(spark, part_bytes):
    repeated_prompt_format = ChatFormat(
        "{% for m in messages[1:] %}{{ messages[0].content ~ m.content }}{% endfor %}"
    )
    system_prompt = "x" * 100_000
    rows = [
        (7, 0, "system", system_prompt),
        *((7, n, "user", str(n)) for n in range(1, 300)),
    ]
    parts = sorted(
        format_conversations(
            turns(spark, rows), repeated_prompt_format, part_bytes
        ).collect()
    )
    assert max(len(part.text) for part in parts) <= 8 << 20
    assert not any(part.is_whole for part in parts)
    assert "".join(part.text for part in parts).split(system_prompt) == [
        "",
        *map(str, range(1, 300)),
    ]


def test_rejects_unsplittable_template_even_on_empty_input(spark):
    with pytest.raises(TemplateError, match="single value"):
        format_conversations(turns(spark, []), ChatFormat("{{ messages | tojson }}"))


def test_sample_round_trip_matches_sql(spark, tiny_folder):
    result_df = queries.chat_round_trip(spark, tiny_folder)
    assert_matches_sql(result_df, tiny_folder, queries.CHAT_ROUND_TRIP_SQL)


def test_llama3_renders_role_headers():
    messages = [
        {"role": "user", "content": "Hi"},
        {"role": "assistant", "content": "Yes"},
    ]
    text, [(start, end)] = compile_template(LLAMA3.template)(messages)
    assert text[:start] == (
        "<|begin_of_text|><|start_header_id|>user<|end_header_id|>\n\nHi<|eot_id|>"
        "<|start_header_id|>assistant<|end_header_id|>\n\n"
    )
    assert text[start:] == text[start:end] == "Yes<|eot_id|>"


def test_sample_digests_match_reference(spark, tiny_folder):
    sample_df = read_table(spark, tiny_folder, "conversations")
    assert collect_digests(format_conversations(sample_df)) == reference_digests(
        sample_df.collect()
    )


def test_computing_digests_renders_each_part_only_once(spark):
    def count_rows(batches):
        for batch in batches:
            row_count.add(len(batch))
            yield batch

    row_count = spark.sparkContext.accumulator(0)
    rows = [
        (1, 0, "user", "short"),
        *((2, n, "assistant", "long " * 200) for n in range(3)),
    ]
    formatted_df = format_conversations(turns(spark, rows), part_bytes=1000)
    assert collect_digests(
        formatted_df.mapInArrow(count_rows, formatted_df.schema)
    ) == reference_digests(rows)
    assert row_count.value == 4


def test_empty_table(spark):
    assert collect_digests(format_conversations(turns(spark, []))) == {}


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError):
        ChatFormat("", control_strings=("#",))
