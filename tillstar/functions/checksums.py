"""Row hashes and checksums for comparing and sampling tables without a primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_BITS = 22


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of the columns, including null flags because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def checksum(columns: Sequence[str], sign: Column | None = None) -> Column:
    """Compute an aggregate checksum that ignores row order but is sensitive to duplicates.

    The checksum is the exact sum of the row hashes. Summing high-precision decimals is slow, so each
    hash is split into three chunks whose sums fit in a long for up to two trillion rows. Rows with a
    ``sign`` of -1 instead of 1 are subtracted, which gives the difference of two checksums.
    """

    def signed_sum(chunk: Column) -> Column:
        return F.sum(chunk if sign is None else chunk * sign)

    hashed, base = row_hash(columns), 2**_CHUNK_BITS
    high = signed_sum(F.shiftright(hashed, 2 * _CHUNK_BITS))
    middle = signed_sum(F.shiftright(hashed, _CHUNK_BITS).bitwiseAND(base - 1))
    low = signed_sum(hashed.bitwiseAND(base - 1))
    return (high.cast("decimal(38,0)") * base + middle) * base + low
