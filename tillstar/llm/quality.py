"""Rule-based quality filtering of web text: line-level rules first, then document-level rules.

Every rule is a per-row Spark SQL expression, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import let
from tillstar.llm.columns import (
    attach,
    null_to_empty,
    make_struct,
    unique_column_name,
    with_text,
)

SYMBOLS = "#*$%&|<>"
LINE_RULES = ("boilerplate", "navigation", "punctuation")

# Common website boilerplate in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "datenschutzerklärung",
    "politique de confidentialité",
    "política de privacidad",
    "terms of use",
    "terms of service",
    "nutzungsbedingungen",
    "mentions légales",
    "aviso legal",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "verwendet cookies",
    "utilise des cookies",
    "utiliza cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
)
# Filler that often surrounds those phrases. On its own it does not indicate boilerplate.
BOILERPLATE_FILLERS = (
    "this site",
    "this website",
    "our site",
    "our website",
    "we",
    "our",
    "please",
    "copyright",
    "by using",
    "by continuing",
    "by clicking",
    "you agree",
    "you accept",
    "you consent",
    "accept",
    "to improve",
    "to enhance",
    "to ensure",
    "to personalize",
    "to analyze",
    "to view",
    "to browse",
    "your experience",
    "best experience",
    "browsing experience",
    "your browser",
    "your inbox",
    "learn more",
    "more information",
    "latest news",
    "latest updates",
    "powered by",
    "diese seite",
    "diese website",
    "weitere informationen",
    "unserer",
    "ce site",
    "votre expérience",
    "pour améliorer",
    "en savoir plus",
    "este sitio",
    "su experiencia",
    "para mejorar",
    "más información",
)
# Link and button labels in the same languages.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "contact us",
    "about us",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
    "add to cart",
    "startseite",
    "anmelden",
    "impressum",
    "weiterlesen",
    "zurück",
    "accueil",
    "connexion",
    "lire la suite",
    "suivant",
    "précédent",
    "inicio",
    "iniciar sesión",
    "leer más",
    "siguiente",
)

_MENU_SEPARATOR = r" [|>»›·•] "
# An opening quote in one language is a closing quote in another, and French puts a space before it.
_SENTENCE_END = r"[.!?…。！？؟।][\"'“”‘’«»‹›」』)）\]\s\u00A0\u202F]*+\z"
# Match the whole line after a leading copyright notice or placeholder: the rest is a name or filler.
_COPYRIGHT_OR_PLACEHOLDER = (
    r"\A\P{L}*?(?:©|(?:copyright *+)?\(c\) *+\d|copyright *+[©\d]|lorem ipsum dolor).*"
)
_ANY_PUNCTUATION = r"[.,;:!?…。，、！？؟،।]"
_REPEATED_PUNCTUATION = r"[!?#*$%&]{2,}"
_OTHER_WHITESPACE = "\t\x0b\x0c\r"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``assess_quality``. Ratios are given as integer percentages."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30
    # A matching line is boilerplate only if it is mostly phrases, filler and navigation labels.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_padding: tuple[str, ...] = BOILERPLATE_FILLERS
    max_stock_letters_percent: int = 50
    max_boilerplate_words: int = 30
    # A menu is a line with three or more short entries.
    navigation_captions: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_entry_words: int = 3
    # Short lines without terminal punctuation are fragments; longer ones may be wrapped prose.
    max_fragment_words: int = 4
    max_unpunctuated_words: int = 120
    max_piled_marks_percent: int = 30


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. A non-blank line is removed by the
    first rule it fails and counted in ``n_<rule>_lines``:

    - boilerplate: the line is short, has a whole-word match for a legal, cookie or placeholder
      phrase, and is mostly boilerplate by letter count. Prose that only mentions a phrase is kept.
    - navigation: the line is a single link label or a menu of delimited entries.
    - punctuation: the line is a short fragment without terminal punctuation, is long and has no
      punctuation at all, or has too many punctuation runs such as ``!!`` or ``$$$``.

    ``word_chars`` counts the code points in words, and ``lost_chars`` those in removed lines. A
    document is kept unless too high a percentage is removed or ``base_failed`` is true, meaning
    ``n_words`` is too low or ``n_repeat_words`` (words covered by a repeated n-gram) is too high.
    ``n_symbols`` and ``n_dup_lines`` (duplicates of an earlier line) are informational only. A
    percentage equal to its threshold passes.

    Null text is treated as empty and is not kept. Rows are assessed independently, in time roughly
    linear in their length, so duplicate rows are preserved and empty input gives empty output.
    Input columns with the same name as an output column are overwritten.
    """
    return attach(documents, _assess_text(null_to_empty("text"), rules))


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their input columns and cleaned text."""
    quality_col = unique_column_name(documents, "quality")
    assessed = attach(
        documents,
        F.struct(_assess_text(null_to_empty("text"), rules).alias(quality_col)),
    )
    return with_text(
        assessed.filter(F.col(quality_col).kept), F.col(quality_col).clean_text
    ).drop(quality_col)


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def compute_metrics(lines: Column) -> Column:
        non_blank = F.filter(lines, lambda line: F.size(line.words) > 0)
        passing = F.filter(lines, lambda line: line.fault.isNull())
        failing = F.filter(lines, lambda line: line.fault.isNotNull())
        return make_struct(
            n_words=_array_sum(F.transform(lines, lambda line: F.size(line.words))),
            word_chars=_array_sum(lines.chars),
            n_symbols=F.regexp_count(text, F.lit(f"[{re.escape(SYMBOLS)}]")).cast(
                "long"
            ),
            n_dup_lines=let(non_blank.text, _count_duplicates).cast("long"),
            n_repeat_words=_count_repeated_ngram_words(
                F.flatten(lines.words), rules.repeat_window
            ),
            lost_chars=_array_sum(failing.chars),
            **{
                f"n_{rule}_lines": _count_failed_lines(lines, rule)
                for rule in LINE_RULES
            },
            clean_text=F.array_join(passing.text, "\n"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | too_repetitive
        too_much_removed = (
            100 * metrics.lost_chars > rules.max_lost_percent * metrics.word_chars
        )
        with_base_flag = metrics.withField("base_failed", base_failed)
        return with_base_flag.withField("kept", ~base_failed & ~too_much_removed)

    lines = F.transform(F.split(text, "\n"), lambda line: _assess_line(line, rules))
    return let(let(lines, compute_metrics), apply_thresholds)


def _assess_line(line: Column, rules: QualityRules) -> Column:
    def apply_line_rules(words: Column) -> Column:
        n_words = F.size(words)
        failed_rule = (
            F.when(n_words == 0, None)
            .when(_is_boilerplate(line, n_words, rules), "boilerplate")
            .when(_is_navigation(line, n_words, rules), "navigation")
            .when(_is_badly_punctuated(line, words, rules), "punctuation")
        )
        return make_struct(
            text=line,
            words=words,
            chars=F.length(F.concat_ws("", words)),
            fault=failed_rule,
        )

    # Literal replacements and a single-character split are several times faster than a regex split.
    normalized = line
    for whitespace in _OTHER_WHITESPACE:
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    return let(F.array_remove(F.split(normalized, " "), ""), apply_line_rules)


def _is_boilerplate(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def build_whole_word_pattern(phrases: tuple[str, ...]) -> str:
        longest_first = tuple(sorted(phrases, key=len, reverse=True))
        return rf"(?<!\p{{L}}){_build_alternation(longest_first)}(?!\p{{L}})"

    def count_letters(text: Column) -> Column:
        return F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long")

    all_phrases = (
        rules.boilerplate_phrases
        + rules.boilerplate_padding
        + rules.navigation_captions
    )
    lowered = F.lower(line)
    remaining = F.regexp_replace(
        lowered,
        f"{_COPYRIGHT_OR_PLACEHOLDER}|{build_whole_word_pattern(all_phrases)}",
        "",
    )
    return (
        (n_words <= rules.max_boilerplate_words)
        & lowered.rlike(build_whole_word_pattern(rules.boilerplate_phrases))
        & (
            100 * count_letters(remaining)
            < (100 - rules.max_stock_letters_percent) * count_letters(lowered)
        )
    )


def _is_navigation(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def is_menu(n_separators: Column) -> Column:
        has_short_entries = n_words - n_separators <= rules.max_menu_entry_words * (
            n_separators + 1
        )
        return (n_separators >= 2) & has_short_entries

    is_label = line.rlike(
        rf"\A(?iu)\P{{L}}*+{_build_alternation(rules.navigation_captions)}[^\p{{L}}.]*+\z"
    )
    return is_label | let(F.regexp_count(line, F.lit(_MENU_SEPARATOR)), is_menu)


def _is_badly_punctuated(line: Column, words: Column, rules: QualityRules) -> Column:
    def has_excess_punctuation(n_runs: Column) -> Column:
        return (n_runs >= 2) & (
            100 * n_runs.cast("long") > rules.max_piled_marks_percent * n_words
        )

    n_words = F.size(words).cast("long")
    return (
        ((n_words <= rules.max_fragment_words) & ~line.rlike(_SENTENCE_END))
        | ((n_words > rules.max_unpunctuated_words) & ~line.rlike(_ANY_PUNCTUATION))
        | let(
            F.regexp_count(line, F.lit(_REPEATED_PUNCTUATION)), has_excess_punctuation
        )
    )


def _count_repeated_ngram_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Hashing every other word of each n-gram finds candidates, and only those are compared in full.
    """

    def scan_ngrams(words: Column) -> Column:
        def hash_ngram(last_word: Column, start: Column) -> Column:
            return F.xxhash64(
                *(words[start + offset] for offset in range(0, n - 1, 2)), last_word
            )

        def build_ngram(start: Column) -> Column:
            return make_struct(
                window=F.concat_ws(" ", F.slice(words, start + 1, n)), start=start
            )

        def count_repeated_words(hashes: Column) -> Column:
            ngrams = F.transform(
                hashes,
                lambda ngram_hash, start: make_struct(window=ngram_hash, start=start),
            )
            starts = find_duplicate_starts(
                F.transform(find_duplicate_starts(ngrams), build_ngram)
            )
            return F.when(
                _count_duplicates(hashes) > 0,
                let(F.sort_array(starts), count_covered_positions),
            )

        return let(
            F.transform(F.slice(words, n, F.size(words)), hash_ngram),
            count_repeated_words,
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def select_duplicates(sorted_ngrams: Column) -> Column:
            def has_duplicate(ngram: Column, i: Column) -> Column:
                prev_ngram = F.get(sorted_ngrams, i - 1)
                next_ngram = F.get(sorted_ngrams, i + 1)
                return (ngram.window == prev_ngram.window) | (
                    ngram.window == next_ngram.window
                )

            return F.filter(sorted_ngrams, has_duplicate).start

        return let(F.sort_array(ngrams), select_duplicates)

    def count_covered_positions(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(n))

        return _array_sum(F.transform(starts, count_non_overlapping))

    return F.coalesce(let(words, scan_ngrams), F.lit(0))


def _count_failed_lines(lines: Column, rule: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.fault == rule)).cast("long")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(re.escape(phrase.lower()) for phrase in phrases) or '(?!)'})"
