"""Reducing repeated rows: latest snapshot per key, and top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per ``keys``: the one with the largest ``order`` values.

    ``order`` is compared left to right; remaining ties are broken by the other
    columns, so the choice is deterministic. The reduction is an aggregate
    (``max`` of a struct), so Spark combines copies map-side before the shuffle
    and no group is ever held whole in memory. ``count_as`` adds the number of
    input rows per key.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ranked = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    packed = F.struct(*ranked, *[F.col(f"`{c}`") for c in others])
    aggs = [F.max(packed).alias("__latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"`{c}`") if c in keys else F.col("__latest")[c].alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    salt_cols: Sequence[str] | None = None,
    salt_buckets: int = 32,
    rank_as: str = "__rn",
) -> DataFrame:
    """The first ``n`` rows of every group in the given order (exact).

    One repository can hold a large share of all rows, so the selection runs
    in two rounds: first within (group, salt) where the salt is a hash of
    ``salt_cols``, then within the group over at most ``n * salt_buckets``
    survivors. The group's true top ``n`` is always among the survivors.
    ``order`` must be a total order within the group for a unique answer.
    """
    group_cols = list(group_cols)
    salted = df
    if salt_cols:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
        salted = df.withColumn("__salt", salt)
        w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
        salted = salted.withColumn("__rn1", F.row_number().over(w1)).filter(F.col("__rn1") <= n)
        salted = salted.drop("__rn1", "__salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return salted.withColumn(rank_as, F.row_number().over(w2)).filter(F.col(rank_as) <= n)
