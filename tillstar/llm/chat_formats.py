"""Chat templates and their control strings, which are escaped to prevent special token injection."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

_ESCAPE_PATTERN = re.compile(r"\\(\\|\[n\]|)")


@dataclass(frozen=True)
class ChatFormat:
    """A chat template with its control strings and ``constants``.

    The template receives ``messages``, each with an escaped ``role`` and ``content``. Escaping
    doubles literal backslashes and inserts a backslash after the first character of every control
    string.
    """

    template: str
    control_strings: tuple[str, ...] = ()
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for control in self.control_strings:
            if len(control) < 2 or "\\" in control or "[n]".startswith(control[1:4]):
                raise ValueError(f"the control string {control!r} cannot be escaped")

    def escape(self, text: str) -> str:
        """Escape control strings and backslashes. ``unescape`` restores the original text."""
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    def escape_role(self, role: str) -> str:
        """Apply ``escape`` and also escape newlines, since a newline terminates the role."""
        return self.escape(role).replace("\n", r"\[n]")

    @staticmethod
    def unescape(text: str) -> str:
        """Restore text escaped by ``escape`` or ``escape_role``."""
        return _ESCAPE_PATTERN.sub(
            lambda match: "\n" if match[1] == "[n]" else match[1], text
        )

    @cached_property
    def _control_start(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})"
            for text in self.control_strings
        )
        return re.compile("|".join(patterns) or "(?!)")


_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"

CHATML = ChatFormat(
    template=r"""
        {%- for message in messages -%}
            {{ turn_start ~ message.role ~ '\n' }}
            {%- if message.role in trained_roles -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ turn_end ~ '\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt -%}
            {{ turn_start ~ 'assistant\n' }}
        {%- endif -%}
    """,
    control_strings=(_TURN_START, _TURN_END),
    constants={
        "turn_start": _TURN_START,
        "turn_end": _TURN_END,
        "trained_roles": ["assistant"],
        "add_generation_prompt": False,
    },
)

# The loss span includes the assistant's end-of-turn token so that the model learns to stop.
LLAMA3 = ChatFormat(
    template=r"""
        {{- '<|begin_of_text|>' -}}
        {%- for message in messages -%}
            {{ '<|start_header_id|>' ~ message.role ~ '<|end_header_id|>\n\n' }}
            {%- if message.role == 'assistant' -%}
                {% generation %}{{ message.content }}<|eot_id|>{% endgeneration %}
            {%- else -%}
                {{ message.content }}<|eot_id|>
            {%- endif -%}
        {%- endfor -%}
    """,
    control_strings=(
        "<|begin_of_text|>",
        "<|end_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ),
)

# Gemma has no system role, so a leading system message is prepended to the next turn.
GEMMA = ChatFormat(
    template=r"""
        {{- '<bos>' -}}
        {%- set has_system = messages[0].role == 'system' and messages | length > 1 -%}
        {%- for message in (messages[1:] if has_system else messages) -%}
            {%- set is_trained = message.role == 'assistant' -%}
            {{ '<start_of_turn>' ~ ('model' if is_trained else message.role) ~ '\n' }}
            {{- messages[0].content ~ '\n\n' if has_system and loop.first }}
            {%- if is_trained -%}
                {% generation %}{{ message.content }}<end_of_turn>{% endgeneration %}
            {%- else -%}
                {{ message.content }}<end_of_turn>
            {%- endif -%}
            {{ '\n' }}
        {%- endfor -%}
    """,
    control_strings=("<bos>", "<eos>", "<start_of_turn>", "<end_of_turn>"),
)


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text in the ``CHATML`` format into one ``(role, content)`` pair per turn."""
    *turns, remainder = text.split(f"{_TURN_END}\n")
    if remainder or not all(
        turn.startswith(_TURN_START) and "\n" in turn for turn in turns
    ):
        raise ValueError("the text is not a sequence of complete turns")
    pairs = (turn.removeprefix(_TURN_START).split("\n", 1) for turn in turns)
    return [
        (CHATML.unescape(role), CHATML.unescape(content)) for role, content in pairs
    ]
