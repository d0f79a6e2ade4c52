"""Seeded, partitioning-independent random draws.

Randomness never comes from ``rand()`` or row order: every draw is a hash of
the seed, a purpose string and a content key of the row, so the same seed and
input give the same choice however the data is partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)


def row_key(columns: list[str]) -> Column:
    """64-bit content key of a row.

    ``xxhash64`` skips NULL inputs, so each value is paired with its NULL
    flag: rows ``(1, NULL)`` and ``(NULL, 1)`` get different keys.
    """
    parts: list[Column] = []
    for name in columns:
        c = F.col(name)
        parts.extend([c, c.isNull()])
    return F.xxhash64(*parts)


def draw(seed: int, purpose: str, *keys: Column) -> Column:
    """Signed 64-bit draw for ``keys`` under ``seed`` and ``purpose``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def unit_draw(seed: int, purpose: str, *keys: Column) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of :func:`draw`."""
    return F.shiftrightunsigned(draw(seed, purpose, *keys), 11).cast("double") / F.lit(TWO_POW_53)


def hash_bucket(h: Column, bits: int) -> Column:
    """Order-preserving bucket ``0 .. 2**bits - 1`` of a signed 64-bit hash.

    Flipping the sign bit maps signed order to unsigned order, so the top
    ``bits`` bits give buckets whose order agrees with the order of ``h``.
    """
    if bits <= 0:
        return F.lit(0)
    flipped = h.bitwiseXOR(F.lit(-(2**63)))
    return F.shiftrightunsigned(flipped, 64 - bits).cast("int")
