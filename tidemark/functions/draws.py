"""Repeatable random draws keyed on row identity.

``rand(seed)`` depends on how rows are split into partitions, so a re-run on a
differently partitioned input (or after a lost executor) can keep different
rows. A keyed draw hashes ``seed:salt:key`` instead: the same row always gets
the same number, whatever the partitioning, and different salts give
independent draws for different uses (sampling, splitting, bagging).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int, salt: str, *keys) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('seed:salt:key...')."""
    parts = [F.lit(f"{seed}:{salt}")] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str)
                                                    else k.cast("string"), F.lit("\u0000"))
                                         for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    top32 = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return top32.cast("double") / F.lit(4294967296.0)
