"""Keyed permutations of small domains, as Feistel networks in Spark SQL (Black and Rogaway, 2002).

Each round adds a keyed hash of one half of a value to the other half, which is invertible for any
hash function. Distinct values therefore never collide, and no pseudonym lookup table is needed.
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.arrays import let

ROUNDS = 10
_LOOP_LENGTH = 17
# An explicit string of characters, or a range of code points below 2 ** 16.
Alphabet = str | range


class FeistelCipher:
    """Permutations derived from a secret key and scoped to one purpose, such as card numbers."""

    def __init__(self, key: str | bytes, purpose: str) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        key_bytes = key.encode() if isinstance(key, str) else key
        self._key = hmac.new(key_bytes, purpose.encode(), hashlib.sha256).hexdigest()

    def permute_number(
        self, number: Column, left_size: Column | int, right_size: Column | int
    ) -> Column:
        """Permute the integers from 0 to ``left_size * right_size - 1``."""

        def apply_round(value: Column, round_num: Column) -> Column:
            left = integer_divide(value, right_size)
            right = value % right_size
            shift = F.conv(
                F.left(self._hash(round_num, right), F.lit(15)), 16, 10
            ).cast("long")
            return right * left_size + (left + shift) % left_size

        return F.aggregate(_round_numbers(), number.cast("long"), apply_round)

    def permute_subset(
        self,
        number: Column,
        left_size: int,
        right_size: int,
        is_member: Callable[[Column], Column],
    ) -> Column:
        """Permute the integers below ``left_size * right_size`` that satisfy ``is_member``.

        Uses cycle walking: the network is reapplied until it yields a member, in the worst case the
        input itself. SQL has no unbounded loop, so short fixed-length loops are nested, and their
        remaining iterations are no-ops once a member is found.
        """

        def cycle_walk(start: Column, max_steps: int) -> Column:
            def advance(value: Column, _: Column) -> Column:
                next_value = cycle_walk(value, math.ceil(max_steps / _LOOP_LENGTH))
                return F.when(is_member(value), value).otherwise(next_value)

            if max_steps == 1:
                return self.permute_number(start, left_size, right_size)
            return F.aggregate(
                F.sequence(F.lit(1), F.lit(_LOOP_LENGTH)), start, advance
            )

        return cycle_walk(cycle_walk(number, 1), left_size * right_size)

    def permute_text(self, text: Column, alphabets: Sequence[Alphabet]) -> Column:
        """Apply a format-preserving permutation that keeps each character within its alphabet.

        Characters outside all alphabets are unchanged. The Feistel halves are the even and odd
        positions.
        """

        def apply_round(chars: Column, round_num: Column) -> Column:
            def shift_half(seed: Column) -> Column:
                def shift_char(char: Column, i: Column) -> Column:
                    shift = F.shiftrightunsigned(F.xxhash64(seed, i), 2)
                    rotated = _rotate_char(char, shift, alphabets)
                    return F.when((i + round_num) % 2 == 0, rotated).otherwise(char)

                return F.transform(chars, shift_char)

            fixed_half = F.array_join(
                F.filter(chars, lambda _, i: (i + round_num) % 2 == 1), ""
            )
            return let(self._hash(round_num, F.size(chars), fixed_half), shift_half)

        chars = F.split(text, "").cast("array<string>")
        return F.array_join(F.aggregate(_round_numbers(), chars, apply_round), "")

    def _hash(self, *parts: Column) -> Column:
        string_parts = (part.cast("string") for part in parts)
        return F.sha2(F.concat_ws(":", F.lit(self._key), *string_parts), 256)


def integer_divide(number: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic."""
    return F.call_function("div", number.cast("long"), F.lit(divisor).cast("long"))


def _round_numbers() -> Column:
    return F.sequence(F.lit(1), F.lit(ROUNDS))


def _rotate_char(char: Column, shift: Column, alphabets: Sequence[Alphabet]) -> Column:
    def rotate_within(alphabet: Alphabet) -> Column:
        if isinstance(alphabet, range):
            position = F.ascii(char) - alphabet.start
            rotated = F.format_string(
                "%04x", (position + shift) % len(alphabet) + alphabet.start
            )
            return F.when(
                position.between(0, len(alphabet) - 1),
                F.decode(F.unhex(rotated), "UTF-16BE"),
            )
        position = F.instr(F.lit(alphabet), char)
        rotated = ((position + shift) % len(alphabet) + 1).cast("int")
        return F.when(position > 0, F.substring(F.lit(alphabet), rotated, 1))

    return F.coalesce(*map(rotate_within, alphabets), char)
