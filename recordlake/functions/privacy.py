"""Pseudonyms and repeatable random tags, as pure Column expressions.

Everything here runs inside the JVM (sha2, md5, conv), so it stays in
whole-stage code generation and costs nothing extra at scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordlake.functions.common import as_col


def pseudonymize(col: Column | str, salt: str, bits: int = 256, length: int = 12) -> Column:
    """Salted, truncated SHA-2 digest of a value, as lower-case hex.

    The digest is taken over the UTF-8 bytes of ``salt`` followed directly by
    the value, exactly as stored (spaces and case count). NULL stays NULL:
    ``concat`` propagates NULL, which keeps the id filter of validation
    working. Twelve hex digits are 48 bits; tables with tens of millions of
    distinct ids should pass a larger ``length`` to keep collisions rare.
    """
    return F.substring(F.sha2(F.concat(F.lit(salt), as_col(col).cast("string")), bits), 1, length)


def unit_hash(key: Column | str, purpose: str, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) derived from a key.

    It is the first 8 hex digits of ``md5(purpose + ':' + seed + ':' + key)``
    read as an integer and divided by 2**32. A NULL key hashes as ''. Using a
    different ``purpose`` gives an independent draw for the same key.
    """
    text = F.concat(F.lit(f"{purpose}:{seed}:"), F.coalesce(as_col(key), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def tag_fraction(key: Column | str, p: float = 0.1, seed: int = 0) -> Column:
    """True for about ``p`` of the keys: the trusted-label flag."""
    return unit_hash(key, "trusted", seed) < F.lit(p)


def assign_split(key: Column | str, train: float = 0.5, seed: int = 0) -> Column:
    """'train' for about ``train`` of the keys, else 'test'; independent of the flag."""
    return F.when(unit_hash(key, "split", seed) < F.lit(train), F.lit("train")).otherwise(F.lit("test"))
