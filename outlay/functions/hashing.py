"""Keyed hashes that give stable pseudo-random draws per key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix_u32(salt: str, key: Column) -> Column:
    """First 8 hex digits of MD5('<salt>:' || key), read as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(salt: str, key: Column) -> Column:
    """A uniform draw in (0, 1) that depends only on the salt and the key.

    Unlike ``rand()``, it does not change with the partitioning or on a rerun.
    """
    return (md5_prefix_u32(salt, key) + F.lit(0.5)) / F.lit(TWO_POW_32)
