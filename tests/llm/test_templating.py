"""Tests for chat template compilation and rendering. All chat messages are synthetic."""

from __future__ import annotations

import random
from contextlib import nullcontext, suppress

import pytest

from tillstar.llm.templating import closures
from tillstar.llm.templating.closures import compile_template, get_required_context
from tillstar.llm.templating.folding import fold
from tillstar.llm.templating.operations import Excerpt, TemplateError
from tillstar.llm.templating.syntax import parse
from tillstar.llm.templating.tree import Constant, Emit, Variable

MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi 😀"},
    {"role": "assistant", "content": "{{ 1 }}"},
]
RENDER_CASES = {
    "{{ 1 + 2 * 3 }} {{ (1 + 2) * 3 }} {{ 7 // 2 - -1 }} {{ 9 - 3 - 2 }}": "7 9 4 4",
    '{{ \'a\' ~ 1 ~ "\\n}}\\"" }}': 'a1\n}}"',
    "{{ '<' + messages[0].content | trim | upper + '>' }}": "<BE BRIEF.>",
    "{{ messages[-1]['content'] }}{{ messages[9].role }}{{ missing.field }}": "{{ 1 }}",
    "{{ gone | default(name) }} {{ gone is defined }} {{ name is not none }}": "bot False True",
    "{{ 'x' if messages | length > 3 else 'y' if name else 'z' }}{{ 1 if false }}": "y",
    "{{ '' or name }} {{ name and 0 }} {{ not name == 'bot' or 'b' not in ['a'] }}": "bot 0 True",
    "{{ messages[1].content.split(' ')[0].lower() }} {{ [1, 'é'] | tojson }}": 'hi [1, "é"]',
    "{% for m in messages[1:] %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}": "1,2",
    "{% for m in messages %}{% if loop.first %}a{% elif loop.index0 is odd %}b{% else %}c"
    "{% endif %}{% endfor %}": "abc",
    "{% for a in [1, 2] %}{% for b in 'xy' %}{{ b }}{% endfor %}{{ loop.index }}"
    "{% endfor %}": "xy1xy2",
    "{% for a in 'xyz' %}{{ loop.previtem }}{{ loop.revindex }}{{ loop.revindex0 }}"
    "{{ loop['nextitem'] }} {% endfor %}": "32y x21z y10 ",
    "{% for name in [1] %}{{ name }}{% endfor %}{{ name }}": "1bot",
    "{% set n = 1 %}{% for m in messages %}{% set n = n + 1 %}{{ n }}{% endfor %}{{ n }}": "2221",
    "{% if messages %}{% set name = 'new' %}{% endif %}{{ name }}": "new",
    "{% if not messages %}{% set name = 'new' %}{{ 1 // 0 }}{% endif %}{{ name }}": "bot",
    "{% set name = messages[0].role %}{{ name }}": "system",
    "a \n {{- 'b' -}} \n c {# note #}\n  {% if true %}\n d\n  {% endif %}\n{ e }": "abc  d\n{ e }",
}


@pytest.mark.parametrize("source", RENDER_CASES)
def test_output_matches_with_and_without_constant_folding(source, monkeypatch):
    assert (
        compile_template(source, {"name": "bot"})(MESSAGES).text == RENDER_CASES[source]
    )
    monkeypatch.setattr(closures, "fold", lambda body, constants: body)
    assert (
        compile_template(source, {"name": "bot"})(MESSAGES).text == RENDER_CASES[source]
    )


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ begin | upper ~ 2 * 3 }}{% if flag and x %}no{% else %}:{% endif %}{{ x }}"
    )
    assert fold(parse(source), {"begin": "s", "flag": False}) == (
        Emit(Constant("S6:")),
        Emit(Variable("x")),
    )


def test_generation_spans_use_code_point_offsets():
    source = (
        "😀{% generation %}a{% generation %}é{% endgeneration %}{% endgeneration %}-"
    )
    source += "{% generation %}{% endgeneration %}"
    assert compile_template(source)([]) == ("😀aé-", [(1, 3), (4, 4)])


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages.__class__ }}",
        "{{ open('file') }}",
        "{{ messages.append(1) }}",
        "{{ '{0.real}'.format(1) }}",
        "{{ messages | attr('pop') }}",
        "{% include 'file' %}",
        "{% for m in messages %}{{ loop.cycle }}{% endfor %}",
        "{% for m in [1] %}{% set outer = loop %}{{ outer['indx'] }}{% endfor %}",
        "{% if x %}",
        "{% endfor %}",
        "{% for x in y %}{% endif %}",
        "{{ 'open }}",
        "{{ 1 + }}",
        "{{ 1",
        "{# open",
        "{{ " + "(" * 5000 + " }}",
    ],
    ids=lambda source: source[:30],
)
def test_malformed_and_unsafe_templates_do_not_compile(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_errors_include_line_number():
    with pytest.raises(TemplateError, match="line 3: the filter shout"):
        compile_template("a\nb\n{{ x | shout }}")


def test_python_attributes_are_inaccessible():
    source = "{{ messages.pop }}{{ messages[0].items }}{{ ''['__class__'] }}"
    assert compile_template(source)(MESSAGES).text == ""


@pytest.mark.parametrize(
    "value", ["'a' * 999", "'%s' % 1", "1 + 'a'", "raise_exception('no')"]
)
def test_invalid_expression_raises_only_when_evaluated(value):
    render = compile_template("{% if messages %}{{ " + value + " }}{% endif %}")
    assert render([]).text == ""
    with pytest.raises(TemplateError):
        render(MESSAGES)


def wrap_in_loop(expression, iterable="messages"):
    return "{% for m in " + iterable + " %}{{ " + expression + " }}{% endfor %}"


@pytest.mark.parametrize(
    ("source", "ends", "neighbours"),
    [
        ("no loop", 0, 0),
        (wrap_in_loop("m.role ~ loop.revindex ~ messages | length"), 0, 0),
        ("{{ messages and messages[0].role }}{{ (messages | last).role }}", 1, 0),
        (wrap_in_loop("loop.previtem.role", "messages[-500:]"), 0, 1),
        (wrap_in_loop("messages[loop.index0 - 1].role"), 1, 1),
        (
            "{% set rest = messages[1:] %}"
            + wrap_in_loop("rest[loop.index].role", "rest"),
            3,
            3,
        ),
        (
            "{% if x %}"
            + wrap_in_loop("1")
            + "{% else %}"
            + wrap_in_loop("2")
            + "{% endif %}",
            0,
            0,
        ),
    ],
)
def test_required_context_is_inferred_from_ast(source, ends, neighbours):
    required_context = get_required_context(source)
    assert (required_context.ends, required_context.neighbours) == (ends, neighbours)


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_loop("1") * 2,
        "{% for a in 'xy' %}" + wrap_in_loop("1") + "{% endfor %}",
        "{% set all = [messages] %}",
        "{{ messages | tojson }}",
        "{{ messages[1000] }}",
        wrap_in_loop("m in messages"),
        wrap_in_loop("messages[loop.revindex0]"),
        wrap_in_loop("messages[loop.index0 // 2]"),
        wrap_in_loop("messages[loop.index0:] | length"),
        wrap_in_loop("loop[m.role]"),
        wrap_in_loop("messages[loop.index0]", "(messages if x else 'abc')"),
    ],
)
def test_static_analysis_rejects_templates_with_unbounded_context(source):
    with pytest.raises(TemplateError, match="cannot be rendered in parts"):
        get_required_context(source)


def test_chunked_render_matches_full_render_for_accepted_templates():
    def random_index_expr(depth, in_loop):
        fields = [
            "index",
            "index0",
            "index0",
            "revindex",
            "revindex0",
            "length",
        ] * in_loop
        atom = rng.choice(
            ["0", "1", "2", "-1", "-3", *(f"loop.{name}" for name in fields)]
        )
        if not depth:
            return atom
        subexpr = random_index_expr(depth - 1, in_loop)
        compound_exprs = [
            f"({atom} + {subexpr})",
            f"({subexpr} - {atom})",
            f"({atom} if flag else {subexpr})",
        ]
        return rng.choice(
            [
                atom,
                *compound_exprs,
                f"({random_slice_expr(depth - 1)} | length - {atom})",
            ]
        )

    def random_slice_expr(depth):
        if not depth:
            return "messages"
        inner, (start, stop) = random_slice_expr(depth - 1), rng.choices(
            ["", random_index_expr(depth - 1, False)], k=2
        )
        return rng.choice(
            [inner, f"{inner}[{start}:{stop}]", f"({inner}[1:] or messages)"]
        )

    def render_in_chunks(render, required_context, size):
        for start in range(0, len(turns), size):
            neighbours = range(
                start - required_context.neighbours,
                start + size + required_context.neighbours,
            )
            ends = [
                *range(required_context.ends),
                *range(len(turns) - required_context.ends, len(turns)),
            ]
            context = {
                index: turn
                for index, turn in enumerate(turns)
                if index in [*neighbours, *ends]
            }
            yield render(
                Excerpt(turns[start : start + size], start, len(turns), context)
            ).text

    rng, accepted = random.Random(1), {}
    turns = [{"content": f"<{index}>"} for index in range(30)]
    for _ in range(400):
        outer_expr, loop_expr = (
            f"{random_slice_expr(2)}[{random_index_expr(2, in_loop)}].content"
            for in_loop in (False, True)
        )
        flag_assignment = (
            "{% set flag = messages | length > " + rng.choice(["0", "99"]) + " %}"
        )
        source = (
            flag_assignment
            + "{{ "
            + outer_expr
            + " }}"
            + wrap_in_loop(loop_expr, random_slice_expr(2)) * (rng.random() < 0.9)
        )
        with suppress(TemplateError):
            accepted[source] = get_required_context(source)
    assert len(accepted) > 150
    for source, required_context in accepted.items():
        render = compile_template(source)
        assert {
            "".join(render_in_chunks(render, required_context, size)) for size in (1, 7)
        } == {render(turns).text}


@pytest.mark.parametrize(
    "source", ["{{ messages[2] }}", "{{ messages[1:] }}", wrap_in_loop("1") * 2]
)
def test_template_requiring_full_conversation_rejects_excerpt(source):
    with pytest.raises(TemplateError, match="part"):
        compile_template(source)(Excerpt(MESSAGES[1:2], 1, 3, {0: MESSAGES[0]}))


@pytest.mark.parametrize("size", [1, 2, 4])
@pytest.mark.parametrize(
    "chosen", ["", "[1:]", "[:-1]", "[2:5]", "[-2:]", "[1:][1:-1]", "[5:2]"]
)
def test_chunked_render_matches_full_render_for_loops_over_slices(chosen, size):
    render = compile_template(
        "{{ messages[0].content }}<{% for m in messages" + chosen + " %}"
        "{{ loop.index }}/{{ loop.length }}{{ m.content }}{{ '.' if loop.last else ',' }}"
        "{% endfor %}>{{ messages[-1].content }}"
    )
    turns = [{"content": letter} for letter in "abcdefg"]
    context = {0: turns[0], 6: turns[6]}
    excerpts = (
        Excerpt(turns[start : start + size], start, 7, context)
        for start in range(0, 7, size)
    )
    assert "".join(render(excerpt).text for excerpt in excerpts) == render(turns).text


LONG_STRING_ASSIGNMENT = "{% set a = '" + "x" * 5000 + "' %}"
RESOURCE_EXHAUSTION_TEMPLATES = {
    "doubled text": LONG_STRING_ASSIGNMENT + "{% set a = a ~ a %}" * 60,
    "doubled sum": LONG_STRING_ASSIGNMENT + "{% set a = a + a %}" * 60,
    "doubled list": "{% set a = [a, a] %}" * 60 + "{{ a }}",
    "doubled escapes": LONG_STRING_ASSIGNMENT + "{% set a = a | tojson %}" * 60,
    "replacements": LONG_STRING_ASSIGNMENT
    + "{{ a | replace('', a) | replace('', a) }}",
    "separators": LONG_STRING_ASSIGNMENT + "{{ a | join(a) | join(a) }}",
    "silent loops": LONG_STRING_ASSIGNMENT
    + "{% for b in a %}" * 4
    + "{% endfor %}" * 4,
    "repeated output": LONG_STRING_ASSIGNMENT + "{% for b in a %}{{ a }}{% endfor %}",
}


@pytest.mark.parametrize("name", RESOURCE_EXHAUSTION_TEMPLATES)
def test_render_budget_prevents_resource_exhaustion(name):
    with pytest.raises(TemplateError, match="far more work"):
        compile_template(RESOURCE_EXHAUSTION_TEMPLATES[name])(MESSAGES)


@pytest.mark.parametrize(("length", "is_stopped"), [(100, False), (2000, True)])
def test_render_budget_enforcement_is_independent_of_chunk_size(length, is_stopped):
    render = compile_template(wrap_in_loop("m.content | join(m.content)"))
    turns = [{"content": "x" * length}, *[{"content": ""}] * 999]
    for size in (1, 30, 1000):
        with (
            pytest.raises(TemplateError, match="far more work")
            if is_stopped
            else nullcontext()
        ):
            assert (
                render(Excerpt(turns[:size], 0, len(turns), {})).text == "x" * length**2
            )


def test_excessively_long_operator_chain_does_not_compile():
    with pytest.raises(TemplateError, match="too deeply"):
        compile_template("{{ " + "x ~ " * 5000 + "x }}")


@pytest.mark.parametrize(("turns", "length"), [(1, 20_000_000), (50_000, 0)])
def test_render_budget_scales_with_conversation_size(turns, length):
    render = compile_template(
        "{% for m in messages %}{% if loop.index <= messages | length and messages[0] %}"
        "{{ '<' + m.role + '>' + m.content | trim | replace('x', 'y') }}{% endif %}{% endfor %}"
    )
    text = render([{"role": "user", "content": "x" * length}] * turns).text
    assert text == f"<user>{'y' * length}" * turns
