"""Keyed uniform numbers for reproducible sampling.

u(seed, salt, key) reads the first 13 hex digits of md5('seed|salt|key') as an
integer x and returns (x + 0.5) / 2**52.  It depends only on its inputs, never
on partitioning or row order, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def keyed_hex_int(seed: int, salt: str, key: Column) -> Column:
    """x: the first 13 hex digits of md5(seed|salt|key) as a bigint; null key gives null."""
    text = F.concat(F.lit(f"{int(seed)}|{salt}|"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def keyed_uniform(seed: int, salt: str, key: Column) -> Column:
    """u in (0, 1), a pure function of seed, salt and key."""
    return (keyed_hex_int(seed, salt, key).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)
