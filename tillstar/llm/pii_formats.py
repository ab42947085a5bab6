"""PII types with their detection patterns, validation and format-preserving pseudonymization."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.arrays import array_literal, let
from tillstar.llm.columns import make_struct
from tillstar.llm.feistel import FeistelCipher, integer_divide

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_SHORT_MONTHS = tuple(name[:3] for name in MONTHS)
_GERMAN_MONTHS = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
_FRENCH_MONTHS = (
    "janvier",
    "février",
    "mars",
    "avril",
    "mai",
    "juin",
    "juillet",
    "août",
    "septembre",
    "octobre",
    "novembre",
    "décembre",
)
_SPANISH_MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
# Each character of an email local part is permuted within its alphabet. The alphabets are disjoint.
_LOCAL_PART_ALPHABETS = (
    ascii_lowercase,
    digits,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "άέήίαβγδεζηθικλμνξοπρςστυφχψωϊϋόύώ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "".join(filter(str.islower, map(chr, range(0x0100, 0x0250)))),  # extended Latin
    "".join(filter(str.islower, map(chr, range(0x1EA0, 0x1EFA)))),  # Vietnamese
    "".join(filter(str.islower, map(chr, range(0x0452, 0x0500)))),  # extended Cyrillic
    range(0x0561, 0x0587),  # Armenian
    range(0x05D0, 0x05EB),  # Hebrew
    range(0x0621, 0x064B),  # Arabic
    range(0x0671, 0x06D4),  # extended Arabic
    range(0x0904, 0x093A),  # Devanagari
    range(0x0E01, 0x0E2F),  # Thai
    range(0x10D0, 0x10F1),  # Georgian
    range(0x3041, 0x3097),  # Hiragana
    range(0x30A1, 0x30FB),  # Katakana
    range(0x4E00, 0x9FA6),  # Han
    range(0xAC00, 0xD7A4),  # Hangul
)
# Dates are permuted among the 17 x 4297 days of these two centuries.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_DAY_FACTORS = (17, 4297)
# US Social Security numbers: areas 001 to 899 except 666, with a nonzero group and serial.
_AREAS = 898
_UNUSED_AREA = 666
_GROUPS = 99
_SERIALS = 9999
# International calling codes: 1, 7 and the two-digit codes are listed; the rest have three digits.
_CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
# Typical maximum national number length per calling code. Numbers can be up to 3 digits shorter.
NATIONAL_DIGITS = {
    8: "45 47 53 65 852",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66 93 94 212 254 351 353 380 420 421 966 971 972",
    10: "1 7 20 30 44 57 58 60 63 64 81 82 84 90 91 92 95 98 234 358 880",
    11: "39 43 49 52 54 55 86",
    12: "62",
}
_DIGITS_AFTER_TRUNK_ZERO = 10
# IBAN lengths for the countries where IBANs are most common.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
# Card number prefixes used by the card networks.
CARD_ISSUER = "[3-6]|2[2-7]"

_WORD_END = r"(?![0-9A-Za-z])"
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = rf"{_WORD_END}(?![.-]\d)"
_HEX = "[0-9A-Fa-f]"
# Context keywords that identify a number when its format alone is ambiguous.
_PHONE_LABELS = (
    "call|cell|fax|mobile|móvil|phone|tel|telefon|teléfono|telephone|tél|téléphone"
)
_SSN_LABELS = "social security|ssn"
_LABEL_FILLERS = "at|is|me|no|nr|number|on|us"
_NORTH_AMERICAN_PHONE = r"(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
# Thai and East Asian text has no space before an email address, so a script change marks its start.
_UNSPACED_SCRIPT_RANGES = r"\u0E01-\u0E4E\u3041-\u30FA\u30FC\u4E00-\u9FFF\uAC00-\uD7A3"
_EMAIL_LOCAL_PART = (
    rf"[\p{{L}}\d&&[^{_UNSPACED_SCRIPT_RANGES}]][\p{{L}}\p{{M}}\d._%+\-&&[^{_UNSPACED_SCRIPT_RANGES}]]{{0,63}}+"
    rf"|[{_UNSPACED_SCRIPT_RANGES}]{{1,64}}+"
)


@dataclass(frozen=True)
class PiiType:
    """Detection and pseudonymization rules for one type of PII.

    ``pattern`` matches candidates, which may extend into an adjacent number. ``readings`` lists the
    prefixes of a candidate that could be a valid value, most likely first. ``pseudonym`` returns
    null for a value that fails validation. ``wraps`` marks types whose validation is strict enough
    to treat a line break as a space; their patterns must not have a space in a character class.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    readings: Callable[[Column], Column] = F.array
    wraps: bool = False


def _build_label_pattern(labels: str) -> str:
    """Build the regex for a number's label. Labels have no digits, so pseudonyms preserve them."""
    return rf"(?iu:(?:{labels})(?:\.?[ -](?:{_LABEL_FILLERS})){{0,2}})[ .:#=]{{1,4}}+"


def _list_group_prefixes(
    candidate: Column, has_expected_length: Callable[[Column], Column]
) -> Column:
    """List the prefixes that end at a group boundary, expected lengths first, then longest first."""

    def build_prefixes(groups: Column) -> Column:
        return F.transform(
            groups, lambda _, i: F.array_join(F.slice(groups, 1, i + 1), "")
        )

    def add_sort_key(text: Column, i: Column) -> Column:
        return make_struct(
            is_usual=has_expected_length(text).eqNullSafe(True), at=i, text=text
        )

    prefixes = let(F.split(candidate, "(?<=[0-9A-Za-z])(?=[ -])"), build_prefixes)
    return F.sort_array(F.transform(prefixes, add_sort_key), asc=False).text


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    def build_address(permuted: Column) -> Column:
        return F.when(permuted != local_part, F.concat_ws("@", permuted, domain))

    local_part = F.lower(F.substring_index(value, "@", 1))
    domain = F.substring_index(value, "@", -1)
    return let(cipher.permute_text(local_part, _LOCAL_PART_ALPHABETS), build_address)


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    prefix, token = (F.regexp_extract(value, "(0x)?(.*)", group) for group in (1, 2))
    permuted = _match_case(
        token, cipher.permute_text(F.lower(token), [digits, "abcdef"])
    )
    return F.when(token.rlike(r"\d") & token.rlike(r"\D"), F.concat(prefix, permuted))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    def mod97(text: Column) -> Column:
        def update_remainder(acc: Column, char: Column) -> Column:
            return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

        return F.aggregate(F.split(text, ""), F.lit(0), update_remainder)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - mod97(F.concat(account, country, F.lit("00")))
        return F.concat(country, F.format_string("%02d", check_digits), account)

    country = F.upper(F.left(value, F.lit(2)))
    account = F.upper(F.translate(F.substr(value, F.lit(5)), " -", ""))
    rotated = F.concat(account, F.left(value, F.lit(4)))
    is_valid = F.length(rotated).between(15, 34) & (mod97(rotated) == 1)
    permuted = let(cipher.permute_text(account, [digits, ascii_uppercase]), build_iban)
    return F.when(
        is_valid,
        _match_case(value, _apply_original_format(value, F.lower(permuted), "[^ -]")),
    )


def _list_iban_prefixes(candidate: Column) -> Column:
    """List the prefixes that could be an IBAN, or null if an unknown country precedes a known one.

    Many other identifiers are lowercase or hyphenated, so such prefixes must match their country's
    IBAN length exactly.
    """

    def has_expected_length(text: Column) -> Column:
        return F.length(F.translate(text, " -", "")) == expected_length

    def is_plausible(text: Column) -> Column:
        return ~text.rlike("[a-z-]") | has_expected_length(text)

    expected_length = _reverse_lookup(
        IBAN_LENGTHS, F.upper(F.left(candidate, F.lit(2)))
    )
    next_iban_length = _reverse_lookup(
        IBAN_LENGTHS, F.regexp_extract(candidate, r" ([A-Z]{2})\d\d", 1)
    )
    prefixes = F.filter(
        _list_group_prefixes(candidate, has_expected_length), is_plausible
    )
    return F.when(expected_length.isNotNull() | next_iban_length.isNull(), prefixes)


def _build_iban_pattern(letters: str) -> str:
    alnum = f"[0-9{letters}]"
    grouped = (f"(?:{sep}{alnum}{{4}}){{2,7}}(?:{sep}{alnum}{{1,3}})?" for sep in " -")
    return rf"[{letters}]{{2}}\d\d(?:{alnum}{{11,30}}|{'|'.join(grouped)}){_WORD_END}"


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    def build_pseudonym(number: Column) -> Column:
        account = cipher.permute_text(
            F.substring(number, 2, F.length(number) - 2), [digits]
        )
        permuted = let(F.concat(F.left(number, F.lit(1)), account), _append_luhn_digit)
        # Four-digit groups that do not total 16 digits are more often a list of unrelated numbers.
        is_irregular = value.rlike(r"^\d{4}\D\d{4}\D") & (F.length(number) != 16)
        is_plausible = F.length(number).between(13, 19) & (
            ~is_irregular | _has_known_issuer(number)
        )
        is_valid = is_plausible & _passes_luhn(number)
        return F.when(is_valid, _apply_original_format(value, permuted))

    return let(_extract_digits(value), build_pseudonym)


def _list_card_prefixes(candidate: Column) -> Column:
    """List the prefixes that could be a card number, or null if a likelier one starts at digit 5.

    A match that starts at a year just before a card number passes the Luhn check one time in ten,
    and must be rejected in favor of the real card number.
    """

    def precedes_card_number(number: Column) -> Column:
        suffix = F.substr(number, F.lit(5))
        is_more_likely = (
            (F.length(suffix) == 16)
            & _has_known_issuer(suffix)
            & ~_has_known_issuer(number)
        )
        return is_more_likely & _passes_luhn(suffix)

    prefixes = _list_group_prefixes(
        candidate, lambda text: F.length(_extract_digits(text)) == 16
    )
    return F.when(~let(_extract_digits(candidate), precedes_card_number), prefixes)


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    def build_pseudonym(parts: Column) -> Column:
        permuted = F.concat(parts.code, cipher.permute_text(parts.national, [digits]))
        is_valid = F.length(F.concat(parts.code, parts.national)).between(8, 15)
        return F.when(
            is_valid, _apply_original_format(value, permuted, r"(?<!\((?=0\)))\d")
        )

    return let(_parse_phone(value), build_pseudonym)


def _list_phone_prefixes(candidate: Column) -> Column:
    def has_expected_length(parts: Column) -> Column:
        country_max = _reverse_lookup(
            NATIONAL_DIGITS, F.regexp_replace(parts.code, "^00", "")
        )
        max_digits = F.when(parts.code == "0", _DIGITS_AFTER_TRUNK_ZERO).otherwise(
            country_max
        )
        return (max_digits - F.length(parts.national)).between(0, 3)

    prefixes = _list_group_prefixes(
        candidate, lambda text: let(_parse_phone(text), has_expected_length)
    )
    return F.when(candidate.rlike(r"^\+[2-9]|^\p{L}\D*0"), prefixes).otherwise(
        F.array(candidate)
    )


def _parse_phone(value: Column) -> Column:
    """Split a phone number into its dialing ``code`` and ``national`` digits.

    A parenthesized trunk prefix, ``(0)``, is excluded from both.
    """

    def split_number(number: Column) -> Column:
        def extract_prefix(pattern: str) -> Column:
            return F.regexp_extract(number, f"^(?:{pattern})", 0)

        code = (
            F.when(value.startswith("+"), extract_prefix(_CALLING_CODE))
            .when(value.rlike(r"^\p{L}"), extract_prefix(f"00(?:{_CALLING_CODE})|[01]"))
            .otherwise(F.left(number, F.length(number) - 10))
        )
        return make_struct(code=code, national=F.substr(number, F.length(code) + 1))

    return let(_extract_digits(F.replace(value, F.lit("(0)"))), split_number)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    def format_ssn(rank: Column) -> Column:
        area = integer_divide(rank, _GROUPS * _SERIALS) + 1
        area += (area >= _UNUSED_AREA).cast("int")
        group = integer_divide(rank, _SERIALS) % _GROUPS + 1
        serial = rank % _SERIALS + 1
        return _apply_original_format(
            value, F.format_string("%03d%02d%04d", area, group, serial)
        )

    fields = ((1, 3), (4, 2), (6, 4))
    area, group, serial = (
        F.substring(_extract_digits(value), *field).cast("long") for field in fields
    )
    is_valid = (
        area.between(1, _AREAS + 1)
        & (area != _UNUSED_AREA)
        & (group > 0)
        & (serial > 0)
    )
    area_rank = area - 1 - (area > _UNUSED_AREA).cast("int")
    rank = (area_rank * _GROUPS + group - 1) * _SERIALS + serial - 1
    return F.when(
        is_valid,
        let(cipher.permute_number(rank, _AREAS * _GROUPS, _SERIALS), format_ssn),
    )


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's width: 0-9, 10-99 or 100-255."""

    def parse_octet(text: Column) -> Column:
        range_start = F.element_at(array_literal([0, 10, 100], "long"), F.length(text))
        range_size = F.element_at(array_literal([10, 90, 156], "long"), F.length(text))
        return make_struct(
            lowest=range_start, count=range_size, rank=text.cast("long") - range_start
        )

    def build_pseudonym(octets: Column) -> Column:
        def format_address(rank: Column) -> Column:
            parts = []
            for i in reversed(range(4)):
                parts.insert(0, rank % radixes[i] + octets[i].lowest)
                rank = integer_divide(rank, radixes[i])
            return F.format_string("%d.%d.%d.%d", *parts)

        radixes = [octets[i]["count"] for i in range(4)]
        zero = F.lit(0).cast("long")
        rank = F.aggregate(
            octets, zero, lambda acc, octet: acc * octet["count"] + octet.rank
        )
        permuted = cipher.permute_number(
            rank, radixes[0] * radixes[1], radixes[2] * radixes[3]
        )
        is_valid = F.forall(
            octets, lambda octet: octet.rank.between(0, octet["count"] - 1)
        )
        return F.when(is_valid, let(permuted, format_address))

    return let(F.transform(F.split(value, r"\."), parse_octet), build_pseudonym)


def _pseudonymize_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv6 address, skipping zeros so compressed and expanded forms agree."""
    scope = F.left(value, F.lit(4))
    suffix = F.lower(F.substr(value, F.lit(5)))
    permuted = cipher.permute_text(
        F.translate(suffix, "0:", ""), [digits[1:], "abcdef"]
    )
    formatted = F.concat(scope, _apply_original_format(suffix, permuted, "[^0:]"))
    n_groups, n_double_colons = (
        F.regexp_count(value, F.lit(pattern)) for pattern in (f"{_HEX}+", "::")
    )
    is_valid = F.when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & (n_groups < 8)
    )
    return F.when(is_valid, _match_case(value, formatted))


def _pseudonymize_mac_address(value: Column, cipher: FeistelCipher) -> Column:
    permuted = cipher.permute_text(
        F.translate(F.lower(value), ":-", ""), [digits, "abcdef"]
    )
    # Six hyphen-separated decimal numbers are more often a list or a timestamp than a MAC address.
    is_valid = value.rlike("[:A-Fa-f]")
    return F.when(
        is_valid, _match_case(value, _apply_original_format(value, permuted, _HEX))
    )


class _DateFormat(NamedTuple):
    """A date regex (``look``) and the corresponding Spark datetime pattern (``layout``).

    MONTH in the regex is a placeholder for any of ``months``.
    """

    look: str
    layout: str
    months: tuple[str, ...] = MONTHS

    @property
    def pattern(self) -> str:
        names = "|".join("Sept?" if name == "Sep" else name for name in self.months)
        return self.look.replace("MONTH", f"(?:{names}|{names.upper()})")


# Order matters: the first matching format is used.
_DATE_FORMATS = (
    _DateFormat(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    _DateFormat(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    _DateFormat(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    _DateFormat(r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    *(
        _DateFormat(regex.replace("/", separator), spark_format.replace("/", separator))
        for separator in "/-"
        for regex, spark_format in (
            (r"(?:1[3-9]|[23]\d)/\d\d/\d{4}", "dd/MM/yyyy"),
            (r"(?:1[3-9]|[23]\d)/\d/\d{4}", "d/M/yyyy"),
            (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
            (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
        )
    ),
    *(
        _DateFormat(regex.replace("th", "(?:st|nd|rd|th)"), spark_format, months)
        for months in (MONTHS, _SHORT_MONTHS)
        for regex, spark_format in (
            (r"MONTH \d\d?, \d{4}", "MMMM d, yyyy"),
            (r"MONTH \d\d?th, \d{4}", "MMMM d'th', yyyy"),
            (r"MONTH \d\d? \d{4}", "MMMM d yyyy"),
            (r"MONTH \d\d?th \d{4}", "MMMM d'th' yyyy"),
            (r"\d\d? MONTH \d{4}", "d MMMM yyyy"),
            (r"\d\d? MONTH, \d{4}", "d MMMM, yyyy"),
            (r"\d\d?th MONTH, \d{4}", "d'th' MMMM, yyyy"),
            (r"\d\d?th MONTH \d{4}", "d'th' MMMM yyyy"),
            (r"\d\d?th of MONTH \d{4}", "d'th of' MMMM yyyy"),
        )
    ),
    _DateFormat(r"MONTH\. \d\d?, \d{4}", "MMMM. d, yyyy", _SHORT_MONTHS),
    _DateFormat(r"\d\d-MONTH-\d{4}", "dd-MMMM-yyyy", _SHORT_MONTHS),
    _DateFormat(r"(?:\d\d?|1er) MONTH \d{4}", "d MMMM yyyy", _FRENCH_MONTHS),
    _DateFormat(r"\d\d?\. MONTH \d{4}", "d. MMMM yyyy", _GERMAN_MONTHS),
    _DateFormat(r"\d\d? de MONTH de \d{4}", "d 'de' MMMM 'de' yyyy", _SPANISH_MONTHS),
)


def _build_date_pattern(markers: tuple[str, ...] = ("",)) -> str:
    """Build one regex from the date formats whose ``look`` contains any of ``markers``."""
    formats = (
        fmt for fmt in _DATE_FORMATS if any(marker in fmt.look for marker in markers)
    )
    lookahead = r"\d|[A-Z][A-Za-z]{2,8}+\.? \d"
    return rf"(?={lookahead})(?:{'|'.join(fmt.pattern for fmt in formats)})(?!\.?\d)"


def _permute_day(day: Column, cipher: FeistelCipher) -> Column:
    """Permute a date so that its pseudonym is consistent under both dd/MM and MM/dd ordering.

    Days after the 12th are unambiguous and map to days after the 12th. For any other date, swapping
    the day and month of the input also swaps them in the pseudonym.
    """

    def swap_day_month_if_needed(dt: Column) -> Column:
        needs_swap = F.dayofmonth(day).between(F.month(day) + 1, 12)
        swapped = F.make_date(F.year(dt), F.dayofmonth(dt), F.month(dt))
        return F.when(needs_swap, swapped).otherwise(dt)

    def classify_date(dt: Column) -> Column:
        return F.when(F.dayofmonth(dt) > 12, 2).otherwise(
            F.sign(F.dayofmonth(dt) - F.month(dt))
        )

    def rank_to_date(rank: Column) -> Column:
        return F.date_add(first_day, rank.cast("int"))

    def permute_within_class(dt: Column) -> Column:
        rank = F.datediff(dt, first_day)
        date_class = classify_date(dt)
        permuted = cipher.permute_subset(
            rank, *_DAY_FACTORS, lambda r: classify_date(rank_to_date(r)) == date_class
        )
        return let(rank_to_date(permuted), swap_day_month_if_needed)

    first_day = F.lit(FIRST_DAY)
    return let(swap_day_month_if_needed(day), permute_within_class)


def _pseudonymize_date(value: Column, cipher: FeistelCipher) -> Column:
    def build_pseudonym(fmt: Column) -> Column:
        def permute_and_format(day: Column) -> Column:
            formatted = F.call_function(
                "date_format", _permute_day(day, cipher), fmt.layout
            )
            for ordinal in ("1st", "2nd", "3rd"):
                formatted = F.regexp_replace(
                    formatted, f"(?<!1){ordinal[0]}th", ordinal
                )
            translated = let(
                formatted,
                lambda text: _translate_month_name(text, english_months, fmt.months),
            )
            return F.when(
                day.between(FIRST_DAY, LAST_DAY), _match_case(value, translated)
            )

        normalized = F.regexp_replace(F.lower(value), r"(?<=\d)(?:st|nd|rd)", "th")
        normalized = F.regexp_replace(normalized, r"(?<=1)er|(?<=sep)t\b", "")
        parseable = _translate_month_name(
            normalized, F.transform(fmt.months, F.lower), english_months
        )
        return let(
            F.try_to_timestamp(parseable, fmt.layout).cast("date"), permute_and_format
        )

    def get_index_if_matches(number: int, fmt: _DateFormat) -> Column:
        return F.when(value.rlike(rf"\A{fmt.pattern}\z"), number)

    # Spark only parses and formats English month names.
    english_months = array_literal(MONTHS, "string")
    format_specs = [
        {"layout": fmt.layout, "months": fmt.months} for fmt in _DATE_FORMATS
    ]
    formats = array_literal(
        format_specs, "struct<layout: string, months: array<string>>"
    )
    return let(
        F.get(
            formats,
            F.coalesce(*starmap(get_index_if_matches, enumerate(_DATE_FORMATS))),
        ),
        build_pseudonym,
    )


def _translate_month_name(text: Column, old_names: Column, new_names: Column) -> Column:
    name = F.regexp_extract(text, r"\p{L}{3,}", 0)
    new_name = F.get(new_names, F.array_position(old_names, name).cast("int") - 1)
    return F.coalesce(F.replace(text, name, new_name), text)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _reverse_lookup(table: Mapping[int, str], code: Column) -> Column:
    """Return the key whose space-separated value contains ``code``, or null if there is none."""
    codes, keys = zip(
        *((item, key) for key, items in table.items() for item in items.split())
    )
    key_by_code = F.map_from_arrays(
        array_literal(codes, "string"), array_literal(keys, "int")
    )
    return F.try_element_at(key_by_code, code)


def _has_known_issuer(number: Column) -> Column:
    return number.rlike(f"^(?:{CARD_ISSUER})")


def _passes_luhn(number: Column) -> Column:
    return _append_luhn_digit(F.left(number, F.length(number) - 1)) == number


def _match_case(value: Column, text: Column) -> Column:
    return let(
        text,
        lambda text: F.when(value == F.upper(value), F.upper(text)).otherwise(text),
    )


def _apply_original_format(
    value: Column, new_chars: Column, pattern: str = r"\d"
) -> Column:
    """Replace the characters of ``value`` matching ``pattern`` with ``new_chars``; keep separators."""
    pieces = F.zip_with(
        F.split(value, pattern),
        F.split(new_chars, ""),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    return F.array_join(pieces, "")


def _append_luhn_digit(number: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        doubled = F.translate(digit, digits, "0246813579")
        return F.when(i % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(number), ""), weight_digit)
    check_digit = F.pmod(
        F.aggregate(terms, F.lit(0), lambda acc, term: acc - term), F.lit(10)
    )
    return F.concat(number, check_digit.cast("string"))


_PHONE_SEPARATOR = rf" (?!{_build_date_pattern(('/', 'MONTH'))})|[.-]| ?\(|\) ?"
PII_TYPES = (
    PiiType(
        "email",
        rf"(?:{_EMAIL_LOCAL_PART})@(?:[\p{{L}}\d-]{{1,63}}+\.){{1,8}}\p{{L}}{{2,24}}+",
        _pseudonymize_email,
    ),
    PiiType("secret", rf"(?:0x)?{_HEX}{{32,}}+{_WORD_END}", _pseudonymize_secret),
    PiiType(
        "iban",
        "|".join(map(_build_iban_pattern, ("A-Z", "a-z"))),
        _pseudonymize_iban,
        _list_iban_prefixes,
        wraps=True,
    ),
    PiiType(
        "card",
        r"(?<!\d\.)\d{4}(?:\d{9,15}|(?: \d{4}){2,3} \d{1,4}|(?:-\d{4}){2,3}-\d{1,4}"
        rf"|(?:\.\d{{4}}){{3}}|(?: |-)\d{{6}}(?: |-)\d{{4,5}}){_WORD_END}(?!\.\d)",
        _pseudonymize_card,
        _list_card_prefixes,
        wraps=True,
    ),
    PiiType(
        "ip_address",
        rf"(?<!\d\.)\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_WORD_END}(?!\.\d)",
        _pseudonymize_ipv4,
    ),
    PiiType(
        "ipv6_address",
        rf"(?:[23]{_HEX}|[Ff][C-Ec-e]){_HEX}{{2}}(?:::?{_HEX}{{1,4}}+){{2,7}}+"
        rf"{_WORD_END}(?!:{_HEX}|\.\d)",
        _pseudonymize_ipv6,
    ),
    PiiType(
        "mac_address",
        rf"(?={_HEX}{{2}}[:-])(?<!\b{_HEX}{{2}}[:-]){_HEX}{{2}}"
        rf"(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}}){_WORD_END}(?![:-]{_HEX})",
        _pseudonymize_mac_address,
    ),
    PiiType(
        "ssn",
        rf"(?:{_NUMBER_START}\d{{3}}-\d\d-|{_build_label_pattern(_SSN_LABELS)}\d{{3}}(?: \d\d |\d\d))"
        rf"\d{{4}}{_NUMBER_END}",
        _pseudonymize_ssn,
    ),
    PiiType(
        "phone",
        rf"{_NUMBER_START}(?:(?:\+1[ .-]?|1-)?{_NORTH_AMERICAN_PHONE}|\+1(?:[ .-]?\d){{10}}"
        rf"|\+[2-9](?:(?:{_PHONE_SEPARATOR})?\d){{7,15}}"
        rf"|{_build_label_pattern(_PHONE_LABELS)}(?!{_NORTH_AMERICAN_PHONE}|{_build_date_pattern()})"
        rf"(?:(?:1 ?)?[2-9]\d\d ?\d{{3}}[ -]?\d{{4}}|\(?0(?:(?:{_PHONE_SEPARATOR}| ?/ ?)?\d){{7,14}}))"
        rf"(?:{_NUMBER_END}|(?=x\d))",
        _pseudonymize_phone,
        _list_phone_prefixes,
    ),
    PiiType(
        "date", rf"(?<!\d\.){_build_date_pattern()}", _pseudonymize_date, wraps=True
    ),
)
