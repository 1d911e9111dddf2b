"""Exact and approximate quantiles that scale with the data.

``F.median`` / ``F.percentile`` keep every distinct value of a group in one
task's memory. The exact path here instead collapses ties with an aggregate
(map-side combined), orders the distinct values globally with
:func:`running_totals`, and picks the order statistics whose rank range
contains the wanted positions. Only two rows per (group, probability) survive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.functions import finite_or_null
from mergewise.operators.ordered import running_totals


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Linear-interpolation quantiles (position ``p * (n - 1)``) per group.

    Nulls, NaN and infinities are ignored. Returns ``group_cols..., p, n, value``;
    groups without values give no rows.
    """
    group_cols = list(group_cols)
    vals = df.select(*group_cols, finite_or_null(value_col).alias("__x")).filter(F.col("__x").isNotNull())
    distinct = vals.groupBy(*group_cols, "__x").agg(F.count(F.lit(1)).alias("__cnt"))
    ranked = running_totals(distinct, [F.col("__x").asc()], {"__c": F.col("__cnt")}, group_cols=group_cols)
    ranked = ranked.withColumn("__lo_rank", F.col("__c_cum") - F.col("__cnt"))  # first 0-based rank held
    targets = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("p"),
                F.floor(F.lit(float(p)) * (F.col("__c_total") - 1)).alias("r_lo"),
                F.ceil(F.lit(float(p)) * (F.col("__c_total") - 1)).alias("r_hi"),
                (F.lit(float(p)) * (F.col("__c_total") - 1)).alias("pos"),
            )
            for p in probs
        ]
    )
    hits = ranked.select(*group_cols, "__x", "__lo_rank", "__c_cum", "__c_total", F.explode(targets).alias("t"))
    holds_lo = (F.col("t.r_lo") >= F.col("__lo_rank")) & (F.col("t.r_lo") < F.col("__c_cum"))
    holds_hi = (F.col("t.r_hi") >= F.col("__lo_rank")) & (F.col("t.r_hi") < F.col("__c_cum"))
    hits = hits.filter(holds_lo | holds_hi)
    picked = hits.groupBy(*group_cols, F.col("t.p").alias("p")).agg(
        F.first("__c_total").alias("n"),
        F.max(F.when(holds_lo, F.col("__x"))).alias("__v_lo"),
        F.max(F.when(holds_hi, F.col("__x"))).alias("__v_hi"),
        F.first("t.pos").alias("__pos"),
    )
    frac = F.col("__pos") - F.floor(F.col("__pos"))
    value = F.col("__v_lo") + (F.col("__v_hi") - F.col("__v_lo")) * frac
    return picked.select(*group_cols, "p", F.col("n").cast("bigint").alias("n"), value.alias("value"))


def exact_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Median of each column over its non-null finite values.

    Returns ``feature, present, median`` with one row per column; ``median`` is
    null and ``present`` 0 for a column without values. The columns are
    unpivoted so one distributed pass serves all of them.
    """
    med = exact_quantiles(unpivot_values(df, cols), "value", [0.5], group_cols=["feature"]).select(
        "feature", F.col("n").alias("present"), F.col("value").alias("median")
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, __pos int")
    return (
        names.join(med, "feature", "left")
        .select("feature", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"), "median", "__pos")
        .orderBy("__pos")
        .drop("__pos")
    )


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate medians (``percentile_approx``) with exact present counts.

    The sketch has bounded size per column, so one aggregate pass covers any
    data size; the rank error is at most ``1 / accuracy`` of the count.
    """
    long = unpivot_values(df, cols).filter(F.col("value").isNotNull())
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("present"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "feature string, __pos int")
    return (
        names.join(agg, "feature", "left")
        .select("feature", F.coalesce("present", F.lit(0)).cast("bigint").alias("present"), "median", "__pos")
        .orderBy("__pos")
        .drop("__pos")
    )


def approx_quantiles(
    df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with an exact count ``n``."""
    vals = df.select(*group_cols, finite_or_null(value_col).alias("__x")).filter(F.col("__x").isNotNull())
    agg = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__x", [float(p) for p in probs], accuracy).alias("__q"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    zipped = F.arrays_zip(ps.alias("p"), F.col("__q").alias("value"))
    return agg.select(*group_cols, "n", F.explode(zipped).alias("z")).select(
        *group_cols, F.col("z.p").alias("p"), F.col("n").cast("bigint").alias("n"), F.col("z.value").alias("value")
    )


def unpivot_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form ``feature, value`` of the given columns, non-finite as null."""
    wide = df.select(*[finite_or_null(c).alias(c) for c in cols])
    return wide.unpivot([], list(cols), "feature", "value")
