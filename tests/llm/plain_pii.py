"""Pure-Python reference pseudonymiser for numbers and dates, using a brute-force span search."""

from __future__ import annotations

import hashlib
import hmac
import re
from datetime import date, timedelta
from functools import cache
from string import ascii_uppercase, digits

import xxhash

from tillstar.llm.pii_formats import IBAN_LENGTHS, NATIONAL_DIGITS

FIRST_DAY = date(1900, 1, 1)
IBAN_LENGTH_OF, NATIONAL_DIGITS_OF = (
    {
        code: length
        for length, codes in codes_by_length.items()
        for code in codes.split()
    }
    for codes_by_length in (IBAN_LENGTHS, NATIONAL_DIGITS)
)


def passes_luhn(number):
    values = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def has_valid_issuer_prefix(number):
    return 22 <= int(number[:2]) <= 27 or number[0] in "3456"


def iban_remainder(iban):
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def replace_alphanumerics(value, replacements):
    replacement_iter = iter(replacements)
    return re.sub(
        r"(\(0\))|[0-9A-Z]", lambda match: match[1] or next(replacement_iter), value
    )


class ReferencePseudonymizer:
    """Pseudonymise PII. Each detector returns (has_standard_length, pseudonym), or None on no match."""

    def __init__(self, key):
        self.key = key.encode()

    def rewrite(self, text):
        tokens = list(re.finditer(r"\+?[0-9A-Za-z]+", text))
        segments = []
        cursor = 0
        detectors = (self.secret, self.iban, self.card, self.phone, self.date)
        for i, token in enumerate(tokens):
            candidates = (
                (detector(text[token.start() : end], text[end : end + 6]), end)
                for end in (end_token.end() for end_token in tokens[i : i + 16])
                for detector in detectors
            )
            matches = [
                (result[0], end, result[1]) for result, end in candidates if result
            ]
            if matches and token.start() >= cursor:
                segments += [text[cursor : token.start()], max(matches)[2]]
                cursor = max(matches)[1]
        return "".join([*segments, text[cursor:]])

    def secret(self, value, _):
        if (
            re.fullmatch("[0-9a-f]{32,}", value)
            and not value.isdigit()
            and not value.isalpha()
        ):
            return True, self.permuted("secret", value, digits, "abcdef")

    def iban(self, value, _):
        iban = value.replace(" ", "")
        has_valid_format = value in (iban, " ".join(re.findall(".{1,4}", iban)))
        next_prefix = re.search(r" ([A-Z]{2})\d\d", value)
        if (
            next_prefix
            and next_prefix[1] in IBAN_LENGTH_OF
            and iban[:2] not in IBAN_LENGTH_OF
        ):
            return None
        if has_valid_format and re.fullmatch(r"[A-Z]{2}\d\d[0-9A-Z]{11,30}", iban):
            account = self.permuted("iban", iban[4:], digits, ascii_uppercase)
            pseudonym = (
                f"{iban[:2]}{98 - iban_remainder(f'{iban[:2]}00{account}'):02}{account}"
            )
            if iban_remainder(iban) == 1:
                return len(iban) == IBAN_LENGTH_OF.get(iban[:2]), replace_alphanumerics(
                    value, pseudonym
                )

    def card(self, value, lookahead):
        number = re.sub(r"\D", "", value)
        grouped_match = re.fullmatch(r"\d{4}([ -])(?:\d{4}\1){2,3}\d{1,4}", value)
        has_valid_format = grouped_match or re.fullmatch(
            r"\d+|\d{4}[ -]\d{6}[ -]\d{4,5}", value
        )
        if (
            not has_valid_format
            or not 13 <= len(number) <= 19
            or not passes_luhn(number)
        ):
            return None
        if grouped_match and not has_valid_issuer_prefix(number):
            next_group = re.match(rf"{grouped_match[1]}(\d{{4}})\b", lookahead)
            shifted = number[4:] + next_group[1] if next_group else None
            if len(number) != 16 or (
                shifted and has_valid_issuer_prefix(shifted) and passes_luhn(shifted)
            ):
                return None
        payload = number[0] + self.permuted("card", number[1:-1], digits)
        pseudonym = next(filter(passes_luhn, (payload + digit for digit in digits)))
        return len(number) == 16, replace_alphanumerics(value, pseudonym)

    def phone(self, value, lookahead):
        if lookahead.startswith("/"):
            return None
        number = re.sub(r"\(0\)|\D", "", value)
        if re.fullmatch(r"\+[2-9]\d*( (\(0\))?\d+)*", value) and 8 <= len(number) <= 15:
            country_code = next(
                code for code in NATIONAL_DIGITS_OF if number.startswith(code)
            )
            national_number = self.permuted(
                "phone", number[len(country_code) :], digits
            )
            has_standard_length = (
                0 <= NATIONAL_DIGITS_OF[country_code] - len(national_number) <= 3
            )
            return has_standard_length, replace_alphanumerics(
                value, country_code + national_number
            )

    def date(self, value, _):
        if match := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})", value):
            first, second, year = map(int, match.groups())
            if first > 12:
                return True, f"{self.other_day(date(year, second, first)):%d/%m/%Y}"
            return True, f"{self.other_day(date(year, first, second)):%m/%d/%Y}"

    def other_day(self, day):
        def get_ambiguity_class(value):
            return value.day > 12 or (value.day < value.month, value.day == value.month)

        if day.month < day.day <= 12:
            swapped = self.other_day(date(day.year, day.day, day.month))
            return date(swapped.year, swapped.day, swapped.month)
        candidate = self.step(day)
        while get_ambiguity_class(candidate) != get_ambiguity_class(day):
            candidate = self.step(candidate)
        return candidate

    @cache
    def step(self, day):
        day_offset = (day - FIRST_DAY).days
        for round_num in range(1, 11):
            left, right = divmod(day_offset, 4297)
            day_offset = (
                right * 17
                + (left + int(self.hash("date", round_num, right)[:15], 16)) % 17
            )
        return FIRST_DAY + timedelta(day_offset)

    def permuted(self, purpose, text, *alphabets):
        chars = list(text)
        for round_num in range(1, 11):
            seed = self.hash(
                purpose, round_num, len(chars), "".join(chars[1 - round_num % 2 :: 2])
            )
            for i in range(round_num % 2, len(chars), 2):
                state = xxhash.xxh64_intdigest(seed.encode(), 42)
                shift = 1 + (
                    xxhash.xxh64_intdigest(i.to_bytes(4, "little"), state) >> 2
                )
                alphabet = next(
                    candidate for candidate in alphabets if chars[i] in candidate
                )
                chars[i] = alphabet[(alphabet.index(chars[i]) + shift) % len(alphabet)]
        return "".join(chars)

    @cache
    def hash(self, purpose, *parts):
        key = hmac.new(self.key, purpose.encode(), hashlib.sha256).hexdigest()
        return hashlib.sha256(":".join(map(str, (key, *parts))).encode()).hexdigest()
