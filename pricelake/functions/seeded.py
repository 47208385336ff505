"""Seeded pseudo-random integers that do not depend on partitioning.

``rand(seed)`` depends on partition layout and row order, so a re-run on a
different cluster size draws different values. Hashing the seed, a per-use salt
and the row's keys gives the same draw wherever the row lands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_int(seed: int, salt: str, *keys: Column | str) -> Column:
    """Non-negative integer in ``[0, 2**32)`` from md5 over seed, salt and keys."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw_in_range(u: Column, low: Column, high: Column) -> Column:
    """Integer in ``[low, high)`` from a draw ``u``; ``low`` when the range is empty."""
    width = F.greatest(high - low, F.lit(1).cast("bigint"))
    return low + F.pmod(u, width)
