"""Repeatable pseudo-random draws that depend only on a seed and a row key.

``rand(seed)`` depends on how rows are partitioned, so a split or a synthetic
sample drawn with it changes when the cluster changes. These draws hash the
key instead, so the same input gives the same result under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, *keys: Column | str, salt: str = "") -> Column:
    """A double in [0, 1) from the first 8 hex digits of md5('<seed>:<salt>:<keys>')."""
    parts = [F.lit(f"{seed}:{salt}")]
    for k in keys:
        parts.append(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
