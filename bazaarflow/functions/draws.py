"""Repeatable random draws as native column expressions.

A draw is a hash of (seed, salt, record key), so it depends only on the record and never on
partitioning, row order or retries of a task. Each independent decision uses its own salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _key_columns(key: Column | str | Sequence[Column | str]) -> list[Column]:
    if isinstance(key, (Column, str)):
        key = [key]
    return [F.col(k) if isinstance(k, str) else k for k in key]


def uniform(seed: int, salt: str, key: Column | str | Sequence[Column | str]) -> Column:
    """A uniform double in [0, 1) from the 53 high bits of xxhash64(seed, salt, key...)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *_key_columns(key))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def randint(seed: int, salt: str, key, low: int | Column, high: int | Column) -> Column:
    """A uniform integer in [low, high], both ends included."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    span = (high_c.cast("long") - low_c.cast("long") + F.lit(1)).cast("double")
    return (low_c.cast("long") + F.floor(uniform(seed, salt, key) * span)).cast("long")


def hash_bytes(seed: int, salt: str, key, n_bytes: int) -> Column:
    """``n_bytes`` pseudo-random bytes per record (each byte value equally likely).

    Built from sha2-512 digests of (seed, salt, key, block), 64 bytes per block.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[k.cast("string") for k in _key_columns(key)])
    blocks = []
    for b in range((n_bytes + 63) // 64):
        blocks.append(F.unhex(F.sha2(F.concat(text, F.lit(f"#{b}")), 512)))
    joined = blocks[0] if len(blocks) == 1 else F.concat(*blocks)
    return F.substring(joined, 1, n_bytes)
