"""Detect licence texts and notices by the Dice coefficient of word bigrams, in pure Spark SQL."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal, let
from tillstar.llm.columns import attach, null_to_empty, make_struct, scan_array
from tillstar.llm.license_templates import LicenseTemplate, build_standard_templates

# A version number is a single word. Other words are runs of digits and Latin, Greek or Cyrillic letters.
_WORD_PATTERN = "[0-9]++(?:\\.[0-9]++)?+(?![a-z])|[0-9a-zß-ԯ]++"
_CANONICAL_SPELLINGS = {"licence": "license", "https": "http"}
_SPDX_TAG = "spdx license identifier"
# Matches a licence field in package metadata or a page footer, up to its value.
_LICENSE_FIELD_PATTERN = (
    r"""license(?:-expression|s|__)?+["'*]{0,2}+\s*+[:=](?:\s*+\{\s*+text\s*+=)?"""
)
_IDENTIFIER_PATTERN = r"(?:[\w.+]|-\s*+){1,64}+"
# Matches an operand of an SPDX expression and the operator that follows it.
_OPERAND_PATTERN = (
    r"(?:spdx\W++license\W++identifier|\G(?!\A))"
    rf"\W*+{_IDENTIFIER_PATTERN}(?:\s++with\s++{_IDENTIFIER_PATTERN})?[\s)]++(?:or|and)\b"
)
_TEMPLATE_SCHEMA = """
    struct<license: string, bigrams: array<string>, counts: array<int>, size: int, fewest: int,
    most: int, required: array<string>, cues: array<string>>
"""
_MATCHES_SCHEMA = (
    "array<struct<license: string, dice: double, shared_bigrams: int, line: int>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add columns describing the licences detected in each document.

    Matching ignores case, punctuation, comment markers and line breaks. A field such as
    ``License: MIT`` is treated as an SPDX tag, as is each operand of an SPDX expression.

    A licence rarely spans a whole document, so word windows of every position and length are
    considered. A window matches a template if it contains the required phrase and the Dice
    coefficient of their bigram multisets is at least ``threshold``. Templates and windows that
    cannot reach the threshold because of their size are pruned.

    When two matches overlap by more than half of the shorter one, the match that exceeds the
    threshold by more bigrams is kept. A passage therefore matches only one of several similar
    licences.

    ``matches`` has one entry per licence, with the ``dice``, ``shared_bigrams`` and starting
    ``line`` of its largest match, sorted by descending ``shared_bigrams``. ``license`` and ``dice``
    come from the first entry, or are null if there is none. Ties go to the earlier window and to
    the identifier that sorts first. Null or empty text never matches, and long text is scanned in
    full in roughly linear time. Rows are scanned independently, so duplicates are preserved and
    empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    scanner = _LicenseScanner(
        build_standard_templates() if templates is None else templates, threshold
    )

    def summarise_matches(matches: Column) -> Column:
        best = F.get(matches, 0)
        return make_struct(license=best.license, dice=best.dice, matches=matches)

    return attach(
        documents, let(scanner.matches(null_to_empty("text")), summarise_matches)
    )


class _LicenseScanner:
    """Builds match expressions for a set of templates, embedded as literals in the query plan.

    A *hit* is an occurrence of a template bigram in the text. A window's *margin* is twice its
    shared bigram count minus the threshold times the sum of the window and template sizes, scaled
    to an integer. It is non-negative if and only if the Dice coefficient reaches the threshold.
    *Cues* are bigrams used as a prefilter: every match contains at least one.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        entries = [self._entry(template) for template in templates]
        self._templates = array_literal(entries, _TEMPLATE_SCHEMA)
        self._known, self._cues = (
            sorted({bigram for entry in entries for bigram in entry[field]})
            for field in ("bigrams", "cues")
        )

    def _entry(self, template: LicenseTemplate) -> dict:
        required_words = _tokenize_template(template.required)
        required_bigrams = Counter(map(" ".join, pairwise(required_words)))
        bigrams = Counter(map(" ".join, pairwise(_tokenize_template(template.text))))
        if not bigrams:
            raise ValueError(
                f"a template of {template.license} has fewer than two words"
            )
        if len(required_words) == 1 or not required_bigrams <= bigrams:
            raise ValueError(
                f"{template.required!r} is not two or more words of its template"
            )
        # A Dice coefficient of t implies an overlap of at least t / (2 - t) of each side.
        min_overlap_ratio = self._threshold / (2 - self._threshold)
        size = bigrams.total()
        min_shared = math.ceil(size * min_overlap_ratio)
        # A match contains every required bigram and at least one of any size - min_shared + 1
        # template bigrams. Use the longest as cues, since they are the most selective.
        by_length = sorted(
            (required_bigrams or bigrams).elements(),
            key=lambda bigram: (-len(bigram), bigram),
        )
        return {
            "license": template.license,
            "bigrams": list(bigrams),
            "counts": list(bigrams.values()),
            "size": size,
            "fewest": min_shared,
            "most": math.floor(size / min_overlap_ratio),
            "required": required_words,
            "cues": by_length[: 1 if required_bigrams else size - min_shared + 1],
        }

    def matches(self, text: Column) -> Column:
        """Return the best match per licence, skipping texts that contain no cue bigram."""

        def scan(text: Column, words: Column, bigrams: Column) -> Column:
            def to_match(window: Column) -> Column:
                return make_struct(
                    license=window.license,
                    dice=window.dice,
                    shared_bigrams=window.shared,
                    line=_find_line_number(text, window.start),
                )

            indexed_bigrams = F.transform(
                bigrams, lambda bigram, i: make_struct(bigram=bigram, place=i)
            )
            known_bigrams = F.filter(
                indexed_bigrams, lambda x: x.bigram.isin(self._known)
            )
            windows = let(
                known_bigrams,
                lambda known_bigrams: self._matching_windows(words, known_bigrams),
            )
            best_matches = F.transform(_select_best_per_license(windows), to_match)
            has_cue = F.exists(bigrams, lambda bigram: bigram.isin(self._cues))
            return F.when(has_cue, best_matches).otherwise(
                F.array().cast(_MATCHES_SCHEMA)
            )

        def scan_text(text: Column) -> Column:
            def scan_words(words: Column) -> Column:
                return let(
                    _build_bigrams(words), lambda bigrams: scan(text, words, bigrams)
                )

            return let(_words(text), scan_words)

        return let(_normalise_text(text), scan_text)

    def _matching_windows(self, words: Column, known_bigrams: Column) -> Column:
        def filter_templates(distinct_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                max_shared = template.size - F.size(
                    F.array_except(template.bigrams, distinct_bigrams)
                )
                return (
                    (F.size(known_bigrams) >= template.fewest)
                    & F.arrays_overlap(template.cues, distinct_bigrams)
                    & (max_shared >= template.fewest)
                )

            return F.filter(self._templates, is_candidate)

        def match_template(template: Column) -> Column:
            hits = _hits(words, known_bigrams, template)
            return _suppress_overlapping_windows(
                let(hits, lambda hits: self._windows(hits, template))
            )

        candidates = let(F.array_distinct(known_bigrams.bigram), filter_templates)
        return _suppress_overlapping_windows(
            F.flatten(F.transform(candidates, match_template))
        )

    def _windows(self, hits: Column, template: Column) -> Column:
        """Return the highest-margin matching window, if any, from each hit to a subsequent hit.

        A start position is skipped if too few hits follow it, or if starting one word earlier is
        guaranteed to score higher.
        """
        shared_weight = 2 * self._threshold.denominator
        size_penalty = self._threshold.numerator

        def find_best_window(first_hit: Column, i: Column) -> Column:
            def extend_window(state: Column, hit: Column) -> Column:
                shared = state.shared + (hit.used_up_at < first_hit.place).cast("int")
                has_phrase = state.has_phrase | (hit.phrase_at >= first_hit.place)
                length = hit.place - first_hit.place + 1
                margin = shared_weight * shared.cast("long") - size_penalty * (
                    length.cast("long") + template.size
                )
                window = make_struct(margin=margin, shared=shared, length=length)
                is_better = has_phrase & (margin > state.best.margin)
                best = F.when(is_better, window).otherwise(state.best)
                return make_struct(shared=shared, has_phrase=has_phrase, best=best)

            def finalise_window(state: Column) -> Column:
                window = make_struct(
                    start=first_hit.place,
                    license=template.license,
                    end=first_hit.place + state.best.length,
                    margin=state.best.margin,
                    shared=state.best.shared,
                    dice=2 * state.best.shared / (state.best.length + template.size),
                )
                return F.when(state.best.margin >= 0, window)

            no_match = make_struct(
                margin=F.lit(-1).cast("long"), shared=F.lit(0), length=F.lit(0)
            )
            initial_state = make_struct(
                shared=F.lit(0),
                has_phrase=F.size(template.required) == 0,
                best=no_match,
            )
            has_enough_hits = (
                F.get(hits, i + template.fewest - 1).place - first_hit.place
                < template.most
            )
            prev_hit = F.get(hits, i - 1)
            is_dominated = (
                (prev_hit.place == first_hit.place - 1) & prev_hit.always_counts
            ).eqNullSafe(True)
            best = F.aggregate(
                F.slice(hits, i + 1, template.most),
                initial_state,
                extend_window,
                finalise_window,
            )
            return F.when(~is_dominated & has_enough_hits, best)

        return F.array_compact(F.transform(hits, find_best_window))


def _hits(words: Column, known_bigrams: Column, template: Column) -> Column:
    """Return the occurrences of a template's bigrams, sorted by position (``place``).

    A hit does not count in a window that includes position ``used_up_at``, because its bigram has
    already occurred there as many times as in the template. ``always_counts`` is true if including
    the hit cannot stop a later one from counting within the maximum window length. If the required
    phrase ends at the hit, ``phrase_at`` is its start position.
    """

    def encode_bigram(occurrence: Column) -> Column:
        bigram_id = F.array_position(template.bigrams, occurrence.bigram).cast("int")
        return make_struct(number=bigram_id, place=occurrence.place)

    def build_hits(by_bigram: Column) -> Column:
        def build_hit(occurrence: Column, i: Column) -> Column:
            def find_repeat_position(direction: int) -> Column:
                other = F.get(
                    by_bigram,
                    i + direction * F.element_at(template.counts, occurrence.number),
                )
                return F.when(other.number == occurrence.number, other.place)

            phrase_start = occurrence.place + 2 - F.size(template.required)
            phrase = F.transform(
                template.required, lambda _, offset: F.get(words, phrase_start + offset)
            )
            return make_struct(
                place=occurrence.place,
                used_up_at=F.coalesce(find_repeat_position(-1), F.lit(-1)),
                always_counts=F.coalesce(
                    find_repeat_position(1) - occurrence.place > template.most,
                    F.lit(True),
                ),
                phrase_at=F.when(phrase == template.required, phrase_start).otherwise(
                    -1
                ),
            )

        return F.transform(by_bigram, build_hit)

    occurrences = F.filter(
        F.transform(known_bigrams, encode_bigram), lambda x: x.number > 0
    )
    return F.sort_array(let(F.sort_array(occurrences), build_hits))


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Resolve conflicting windows in a left-to-right sweep, keeping the one with the higher margin.

    Two windows conflict if they overlap by more than half of the shorter one.
    """

    def sweep(sorted_windows: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            best = F.get(sorted_windows, state.leader)
            window = F.get(sorted_windows, i)
            overlap = F.least(best.end, window.end) - window.start
            min_length = F.least(best.end - best.start, window.end - window.start)
            has_conflict = 2 * overlap > min_length
            best_idx = F.when(
                has_conflict & (best.margin >= window.margin), state.leader
            )
            emitted_idx = F.when(~has_conflict.eqNullSafe(True), state.leader)
            return make_struct(leader=best_idx.otherwise(i), finished=emitted_idx)

        # Iterate one index past the end so that the final best window is emitted.
        indices = F.transform(sorted_windows, lambda _, i: i + 1)
        states = scan_array(
            indices, make_struct(leader=F.lit(0), finished=F.lit(0)), step
        )
        return F.transform(
            F.array_compact(states.finished), lambda i: F.get(sorted_windows, i)
        )

    return let(F.sort_array(windows), sweep)


def _select_best_per_license(windows: Column) -> Column:
    def add_sort_key(window: Column) -> Column:
        return make_struct(
            extent=-window.shared,
            closeness=-window.dice,
            license=window.license,
            window=window,
        )

    def deduplicate_by_license(sorted_windows: Column) -> Column:
        def get_first_window(spdx_id: Column) -> Column:
            return F.element_at(
                sorted_windows,
                F.array_position(sorted_windows.license, spdx_id).cast("int"),
            )

        return F.transform(F.array_distinct(sorted_windows.license), get_first_window)

    return let(
        F.sort_array(F.transform(windows, add_sort_key)).window, deduplicate_by_license
    )


def _find_line_number(text: Column, word_idx: Column) -> Column:
    def advance_line(state: Column, line: Column) -> Column:
        next_state = make_struct(
            line=state.line + 1, words=state.words + F.size(_words(line))
        )
        return F.when(state.words > word_idx, state).otherwise(next_state)

    return F.aggregate(
        F.split(text, "\n"), make_struct(line=F.lit(0), words=F.lit(0)), advance_line
    ).line


def _normalise_text(text: Column) -> Column:
    def tag_operands(text: Column) -> Column:
        tagged = F.regexp_replace(text, _OPERAND_PATTERN, f"$0 {_SPDX_TAG} ")
        return F.when(text.contains("spdx"), tagged).otherwise(text)

    text = F.lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return let(
        F.regexp_replace(text, _LICENSE_FIELD_PATTERN, f"$0 {_SPDX_TAG} "), tag_operands
    )


def _words(normalised_text: Column) -> Column:
    return F.regexp_extract_all(normalised_text, F.lit(_WORD_PATTERN), 0)


def _build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.concat(words[i], F.lit(" "), word))


def _tokenize_template(text: str) -> list[str]:
    """Tokenize a template in Python, matching the output of ``_words`` on normalised text."""
    text = text.lower()
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = text.replace(variant, canonical)
    return re.findall(
        _WORD_PATTERN, re.sub(_LICENSE_FIELD_PATTERN, rf"\g<0> {_SPDX_TAG} ", text)
    )
