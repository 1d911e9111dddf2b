"""Exact global order without a single-task window.

An unpartitioned window (``Window.orderBy(...)`` with no ``partitionBy``)
moves every row into one task. Here the rows are range-partitioned on the
full sort key instead (Spark samples the key, so a hot leading value is split
by the later keys), the partitioned rows are written once to the checkpoint
folder so that partition membership is fixed, and each row gets

    running total = total of earlier range partitions + running total inside its partition.

Only one row per range partition (and group) reaches the small offset table,
whose size is bounded by the partition count plus the group count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mergewise.session import materialize


def _small(offsets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Broadcast the offsets of an ungrouped order: they have one row per range
    partition. With groups they grow with the number of groups, and Spark chooses the join."""
    return offsets if group_cols else F.broadcast(offsets)


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    values: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``<name>_cum`` (inclusive running total in ``order``) and
    ``<name>_total`` (group total) for every entry of ``values``.

    ``order`` holds sort-order columns (``F.col("x").asc_nulls_last()``) and
    should be a total order within each group; running totals restart for
    every combination of ``group_cols``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    names = list(values)
    with_vals = df.withColumns({f"__v_{k}": v for k, v in values.items()})
    sort_keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    ranged = with_vals.repartitionByRange(n, *sort_keys).withColumn("__part", F.spark_partition_id())
    ranged = materialize(ranged)

    totals = ranged.groupBy("__part", *group_cols).agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in names])
    # Offsets of each (group, partition): totals of the same group in earlier
    # partitions. The table has one row per (partition, group) pair.
    earlier = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    if not group_cols:
        earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy()
    offsets = totals.select(
        "__part",
        *group_cols,
        *[F.coalesce(F.sum(f"__t_{k}").over(earlier), F.lit(0)).alias(f"__off_{k}") for k in names],
        *[F.sum(f"__t_{k}").over(whole).alias(f"{k}_total") for k in names],
    )

    inside = Window.partitionBy("__part", *group_cols).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = ranged.join(_small(offsets, group_cols), on=["__part", *group_cols], how="inner")
    out = joined.withColumns(
        {f"{k}_cum": F.col(f"__off_{k}") + F.sum(f"__v_{k}").over(inside) for k in names}
    )
    drop = ["__part"] + [f"__v_{k}" for k in names] + [f"__off_{k}" for k in names]
    return out.drop(*drop)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_as: str = "rank",
    count_as: str = "__n",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """1-based position of each row in ``order`` (a total order), restarting
    per ``group_cols``, plus the row count of its group in ``count_as``.

    Rows are range-partitioned on (groups, order) and sorted inside each
    partition, so a row's position inside its partition is read from
    ``monotonically_increasing_id`` in the same pass; no second shuffle is
    needed. The offsets table has one row per (partition, group).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(group_cols)
    sort_keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    ranged = df.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    part = F.spark_partition_id()
    ranged = ranged.withColumn("__part", part).withColumn(
        "__pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    ranged = materialize(ranged)
    totals = ranged.groupBy("__part", *group_cols).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__first")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    if not group_cols:
        earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy()
    offsets = totals.select(
        "__part",
        *group_cols,
        "__first",
        F.coalesce(F.sum("__cnt").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__cnt").over(whole).alias(count_as),
    )
    joined = ranged.join(_small(offsets, group_cols), on=["__part", *group_cols], how="inner")
    rank = F.col("__off") + (F.col("__pos") - F.col("__first")) + 1
    return joined.withColumn(rank_as, rank.cast("bigint")).drop("__part", "__pos", "__first", "__off")


def chronological_split(
    df: DataFrame,
    time_col: str = "created_at",
    tiebreak: Sequence[str] = ("repo", "number"),
    train_fraction: float = 0.8,
    split_as: str = "split",
    rank_as: str = "rank",
) -> DataFrame:
    """Label the first ``floor(n * train_fraction)`` rows by ``time_col``
    (nulls last, then ``tiebreak``) as ``'train'`` and the rest ``'test'``.

    Every train time is <= every test time, train and test are disjoint and
    cover all rows; a row's ``rank`` is its 1-based position.
    """
    order = [F.col(time_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    ranked = global_rank(df, order, rank_as=rank_as)
    cut = F.floor(F.col("__n") * F.lit(train_fraction))
    return ranked.withColumn(
        split_as, F.when(F.col(rank_as) <= cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("__n")
