"""MD5-based bucketing of record keys.

The record-key rules hash a text with MD5, read the 128-bit digest as an
unsigned number and take it modulo ``m``. ``conv`` cannot hold 128 bits, so the
digest is folded in four 32-bit chunks: ``r = (r * 2^32 + chunk) mod m``, which
stays inside a signed long for any ``m < 2^31``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_mod(text: Column, modulus: int | Column) -> Column:
    """MD5 of the UTF-8 bytes of ``text`` as an unsigned 128-bit number, modulo ``modulus``."""
    digest = F.md5(text)
    m = modulus if isinstance(modulus, Column) else F.lit(modulus)
    m = m.cast("long")
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, i * 8 + 1, 8), 16, 10).cast("long")
        acc = (acc * F.lit(1 << 32) + chunk) % m
    return acc


def md5_key(text: Column) -> Column:
    """The record-key hash: MD5 modulo 1,000,000 as decimal text (null stays null)."""
    return md5_mod(text, 1_000_000).cast("string")
