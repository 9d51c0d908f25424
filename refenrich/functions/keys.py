"""Key derivation: re-keying, prefixes, composite keys and prefix buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the issuer prefix of an ISIN, used for prefix lookups and for
# co-locating one issuer's records in one partition.
PREFIX_LENGTH = 5


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_prefix(c: Column | str, n: int = PREFIX_LENGTH) -> Column:
    """First ``n`` characters of a key; null when the key is shorter or null."""
    c = col_of(c)
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def key_concat(*parts: Column | str, sep: str | None = None) -> Column:
    """Concatenate key parts as text; null when any part is null.

    ``concat`` (unlike ``concat_ws``) keeps a null part from vanishing, so a
    record with a missing part gets no key instead of a wrong one.
    """
    cols = [col_of(p).cast("string") for p in parts]
    if sep is not None:
        spaced = []
        for i, c in enumerate(cols):
            if i:
                spaced.append(F.lit(sep))
            spaced.append(c)
        cols = spaced
    return F.concat(*cols)


def java_string_hash(c: Column | str, n: int = PREFIX_LENGTH) -> Column:
    """32-bit signed string hash of the first ``n`` UTF-16 units of a key.

    h = 31 * h + unit, from 0, wrapping at 32 bits: the hash a JVM string
    reports, so buckets agree with producers that partition by it.  Null when
    the key is null or has fewer than ``n`` UTF-16 units.
    """
    utf16 = F.encode(col_of(c), "UTF-16BE")
    units = [F.conv(F.hex(F.substring(utf16, 2 * i + 1, 2)), 16, 10).cast("bigint")
             for i in range(n)]
    h = F.lit(0).cast("bigint")
    for unit in units:
        # Reduce to 32 bits after every step; the intermediate stays well
        # inside BIGINT, so no step can overflow.
        h = F.pmod(h * 31 + unit, F.lit(1 << 32))
    signed = F.when(h >= (1 << 31), h - (1 << 32)).otherwise(h)
    return F.when(F.octet_length(utf16) >= 2 * n, signed.cast("int"))


def key_bucket(c: Column | str, buckets: int, n: int = PREFIX_LENGTH) -> Column:
    """Partition of a key: abs(hash of its first ``n`` units) mod ``buckets``."""
    return (F.abs(java_string_hash(c, n).cast("bigint")) % buckets).cast("int")
