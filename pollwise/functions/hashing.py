"""Seeded, partition-independent hashing.

``h(seed, x)`` is the first 15 hexadecimal digits of the MD5 of the text
``"<seed>:<x>"``, read as a BIGINT. Fifteen hex digits fit a signed 64-bit
integer, so the value is never negative. It depends only on the key, never on
row order or partitioning, and other engines compute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 22


def seeded_hash(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """BIGINT hash of ``key`` under ``seed``; NULL keys hash as empty text."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key_col.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
