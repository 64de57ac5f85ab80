"""Deterministic hash expressions that are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

# (offset, width) slices of a 32-digit hex digest, each small enough for a signed 64-bit integer.
_DIGEST_SLICES = ((0, 2), (2, 15), (17, 15))


def md5_bucket(key: Column | str, buckets: int = 10) -> Column:
    """Return the MD5 of the UTF-8 ``key``, as an unsigned 128-bit integer, modulo ``buckets``.

    Spark has no 128-bit integer type, so the remainder is computed from slices of the digest.
    """
    if not 0 < buckets < 2**31:
        raise ValueError(f"buckets must lie between 1 and 2**31 - 1, got {buckets}")
    digest = md5(key)
    total = lit(0)
    for offset, width in _DIGEST_SLICES:
        slice_value = conv(substring(digest, offset + 1, width), 16, 10).cast("bigint")
        total += slice_value % buckets * pow(16, 32 - offset - width, buckets)
    return (total % buckets).cast("int")


def hash_bucket(buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed integer in ``[0, buckets)``."""
    return pmod(xxhash64(*keys), lit(buckets))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)
