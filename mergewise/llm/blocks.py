"""Bring members of equal keys together without one task per hot key.

A group larger than a block is cut into blocks, and every pair of its blocks
becomes a group of its own. Any two members of a key meet in exactly one such
group whose size is bounded by two blocks, however common the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.session import materialize

#: Up to this many hot keys (24 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_KEYS = 100_000


def meet_in_blocks(members: DataFrame, key: str, spread: str, block: int = 2048) -> DataFrame:
    """Rows of ``members`` sorted by (``key``, ``lo``, ``hi``) within partitions.

    ``mine`` is the row's own block of its key. In a group with ``lo`` < ``hi``
    only rows of different blocks are to be compared; pairs of one block meet
    in the group with ``lo`` = ``hi``. ``spread`` is the column whose hash
    chooses the block. Keys with one member are kept; null keys are dropped.
    """
    members = members.where(F.col(key).isNotNull())
    hot = materialize(members.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block))
    found = hot.count()
    if found:
        parts = hot.select(key, F.ceil(F.col("n") / block).cast("int").alias("parts"))
        members = members.join(F.broadcast(parts) if found <= BROADCAST_KEYS else parts, key, "left")
    else:
        members = members.withColumn("parts", F.lit(None).cast("int"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = members.withColumn("mine", F.pmod(F.xxhash64(spread), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    return (
        dealt.withColumns({"lo": F.least("mine", "other"), "hi": F.greatest("mine", "other")})
        .drop("parts", "other")
        .repartition(key, "lo", "hi")
        .sortWithinPartitions(key, "lo", "hi")
    )
