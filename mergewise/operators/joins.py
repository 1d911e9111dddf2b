"""Look-ups by keys some of which hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task may get.
ROWS = 1_000_000


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: Sequence[str], how: str = "left", sizes: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per ``keys``, splitting frequent keys.

    Rows of a key with more than ``ROWS`` of them are dealt into parts by a hash
    of ``spread``, and the key's row of ``table`` is repeated for each part, so
    no task gets a whole hot key. ``sizes`` (``keys`` and ``n``) says how many
    rows each key has; without it they are counted. At most one key in ``ROWS``
    rows is that frequent, so the list of them is sent to every task.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) if sizes is None else sizes
    hot = F.broadcast(sizes.where(F.col("n") > ROWS).select(*keys, F.ceil(F.col("n") / ROWS).cast("int").alias("__parts")))
    part = F.pmod(F.xxhash64(*spread), F.coalesce("__parts", F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1))
    left = rows.join(hot, keys, "left").withColumn("__part", part).drop("__parts")
    right = table.join(hot, keys, "left").withColumn("__part", every).drop("__parts")
    return left.join(right, [*keys, "__part"], how).drop("__part")
