"""Format-preserving PII pseudonymization in pure Spark SQL, with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.arrays import let
from tillstar.llm.columns import (
    attach,
    make_struct,
    scan_array,
    unique_column_name,
    with_text,
)
from tillstar.llm.feistel import FeistelCipher
from tillstar.llm.pii_formats import PII_TYPES, PiiType

# Every PII type contains a match for this pattern, so lines without one can be skipped.
_PREFILTER_PATTERN = "[0-9@]|[:-][A-Fa-f]{0,4}[:-]"
# A newline near a digit may be inside a wrapped value, unless it separates numbers in a column.
_LINE_END = r"\n(?!(?<=[^\r\n]{5}\r?\n)(?: {0,8}\d|(?<=\d[^\n]{0,16}\n)))"
_WORD_START = "(?<![0-9A-Za-z])"
# Typeset numbers are grouped by thin and no-break spaces, which PII types receive as plain spaces.
_ANY_SPACE = r"\p{Zs}"
_ANY_GAP = r"(?:\p{Zs}{0,2}\r?\n\p{Zs}{0,8}+|\p{Zs}{1,2}+)"


def pseudonymize(
    documents_df: DataFrame, key: str | bytes, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and count the replacements per row.

    Each pseudonym is a valid value in the same format. For a given key, the mapping is one-to-one
    and deterministic across documents and runs, regardless of digit grouping. Matching runs left
    to right, trying every word as a start and every group as an end, so an adjacent number does
    not prevent detection. Candidates that fail validation are left unchanged. Cards, IBANs and
    dates are also detected when a line break or two spaces separate their groups.

    - email: digits and letters in the local part are replaced within their script, in lower case;
      the domain is preserved. Supports Latin, Greek, Cyrillic, Armenian, Georgian, Hebrew, Arabic,
      Devanagari, Thai, Chinese, Japanese and Korean. Unchanged local parts are not counted.
      In scripts without spaces, the match includes directly preceding letters of the same script.
    - secret: 32 or more hexadecimal digits, such as an access token.
    - iban: must pass the mod-97 check. Preserves the country code and recomputes the check digits.
    - card: must pass the Luhn check. Preserves the first digit and recomputes the check digit.
    - ip_address: IPv4 with octets up to 255. Preserves each octet's digit count.
    - ipv6_address: global or local, with at least three explicit groups. Preserves the first group
      and all zeros.
    - mac_address: six pairs of hexadecimal digits separated by colons or hyphens.
    - ssn: a number that could have been issued. Without hyphens it needs a label such as "SSN".
    - phone: North American, or international with 8 to 15 digits. The calling code is preserved
      and limits the number's length. Variable-length matches may include a short trailing number.
      A national number without a distinctive format needs a label such as "Tel." or "call us on".
    - date: a valid date from 1900 to 2099, numeric or with an English, German, French or Spanish
      month name. With slashes or hyphens, day and month may come in either order.

    Adds ``n_pseudonyms`` and ``n_<type>``, overwriting columns with those names, and keeps
    ``n_chars`` in sync. Null text stays null with counts of 0, and empty text stays empty. Very
    long text is scanned in full, in linear time. Rows are processed independently, so duplicates
    are preserved and empty input produces empty output.

    Keys derived from ``key`` appear as literals in the query plan, so event logs are as sensitive
    as the key itself.
    """
    temp_col = unique_column_name(documents_df, "pieces")
    segmented_df = attach(
        documents_df,
        F.struct(
            _build_pseudonymized_segments(
                F.col("text").cast("string"), key, pii_types
            ).alias(temp_col)
        ),
    )
    matched_types = F.array_compact(F.col(temp_col).kind)
    counts = {
        f"n_{pii_type.name}": _array_size_or_zero(matched_types)
        - _array_size_or_zero(F.array_remove(matched_types, pii_type.name))
        for pii_type in pii_types
    }
    pseudonymized_df = with_text(segmented_df, F.array_join(F.col(temp_col).text, ""))
    return pseudonymized_df.withColumns(
        {"n_pseudonyms": _array_size_or_zero(matched_types), **counts}
    ).drop(temp_col)


def replace_personal_data(
    documents_df: DataFrame, key: str | bytes, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Replace PII as ``pseudonymize`` does, without adding or overwriting the PII count columns."""
    temp_col = unique_column_name(documents_df, "rewritten")
    text = F.array_join(
        _build_pseudonymized_segments(
            F.col("text").cast("string"), key, pii_types
        ).text,
        "",
    )
    return with_text(
        attach(documents_df, F.struct(text.alias(temp_col))), F.col(temp_col)
    ).drop(temp_col)


def _build_pseudonymized_segments(
    text: Column, key: str | bytes, pii_types: Sequence[PiiType]
) -> Column:
    """Return the new text as ``text, kind`` segments, with ``kind`` set on those with a pseudonym."""
    if not pii_types:
        raise ValueError("name at least one kind of personal data")
    # Use a zero-width lookahead so an invalid candidate cannot hide others that start inside it.
    type_patterns = (
        pii_type.pattern.replace(" ", _ANY_GAP if pii_type.wraps else _ANY_SPACE)
        for pii_type in pii_types
    )
    pattern = f"{_WORD_START}(?=({'|'.join(type_patterns)}))"

    def pseudonymize_line(line: Column, line_index: Column) -> Column:
        def scan_candidates(spans: Column) -> Column:
            candidates = F.regexp_extract_all(prefixed_line, F.lit(pattern), 1)
            candidate_spans = F.zip_with(
                F.slice(spans, 2, F.size(spans)),
                candidates,
                lambda span, candidate: make_struct(stretch=span, candidate=candidate),
            )
            return F.concat(
                build_leading_segment(spans[0]),
                scan_array(
                    candidate_spans, _make_segment(F.lit("")), pseudonymize_span
                ),
            )

        def build_leading_segment(text: Column) -> Column:
            return F.array(
                _make_segment(
                    F.when(line_index > 0, text).otherwise(F.substr(text, F.lit(2)))
                )
            )

        prefixed_line = F.concat(F.lit("\n"), line)
        has_candidate = line.rlike(_PREFILTER_PATTERN) & line.rlike(pattern)
        return F.when(
            has_candidate, let(F.split(prefixed_line, pattern), scan_candidates)
        ).otherwise(build_leading_segment(prefixed_line))

    def pseudonymize_span(prev_segment: Column, span: Column) -> Column:
        """Rewrite the span from one candidate to the next, skipping text an earlier match consumed."""

        def build_segment(match: Column) -> Column:
            original = _restore_whitespace(span.candidate, match.reading)
            n_consumed = F.coalesce(F.length(original), prev_segment.overhang)
            pseudonym = _restore_whitespace(span.candidate, match.text)
            text = F.concat_ws("", pseudonym, F.substr(span.stretch, n_consumed + 1))
            return _make_segment(
                text,
                match.kind,
                F.greatest(n_consumed - F.length(span.stretch), F.lit(0)),
            )

        def match_candidate(candidate: Column) -> Column:
            matches = (
                _find_first_valid_match(
                    candidate, pii_type, FeistelCipher(key, pii_type.name)
                )
                for pii_type in pii_types
            )
            return F.coalesce(*matches)

        match = let(F.regexp_replace(span.candidate, _ANY_GAP, " "), match_candidate)
        return let(F.when(prev_segment.overhang == 0, match), build_segment)

    return F.flatten(F.transform(F.split(text, _LINE_END), pseudonymize_line))


def _find_first_valid_match(
    candidate: Column, pii_type: PiiType, cipher: FeistelCipher
) -> Column:
    """Return the first valid match (``reading``), its PII type (``kind``) and pseudonym (``text``)."""

    def try_variant(acc: Column, variant: Column) -> Column:
        def build_match(pseudonym: Column) -> Column:
            match = make_struct(
                text=pseudonym, kind=F.lit(pii_type.name), reading=variant
            )
            return F.when(pseudonym.isNotNull(), match)

        return F.coalesce(acc, let(pii_type.pseudonym(variant, cipher), build_match))

    no_match = F.lit(None).cast("struct<text: string, kind: string, reading: string>")
    matches_pattern = candidate.rlike(rf"\A(?:{pii_type.pattern})\z")
    return F.when(
        matches_pattern,
        F.aggregate(pii_type.readings(candidate), no_match, try_variant),
    )


def _restore_whitespace(candidate: Column, text: Column) -> Column:
    """Replace the spaces in ``text`` with the original whitespace from ``candidate``."""

    def prepend_separator(group: Column, index: Column) -> Column:
        return F.concat_ws("", F.get(separators, index - 1), group)

    separators = F.regexp_extract_all(candidate, F.lit(_ANY_GAP), 0)
    return F.array_join(F.transform(F.split(text, " "), prepend_separator), "")


def _make_segment(
    text: Column, type_name: Column | None = None, overhang: Column | int = 0
) -> Column:
    """Build a segment struct. ``overhang`` counts the characters its match consumed from later spans."""
    return make_struct(
        text=text, kind=F.lit(type_name).cast("string"), overhang=F.lit(overhang)
    )


def _array_size_or_zero(values: Column) -> Column:
    return F.coalesce(F.array_size(values), F.lit(0)).cast("long")
