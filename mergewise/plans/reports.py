"""Scored sets and reports over the crawl feature table.

Two fixed scorings give reports that do not depend on training:

* regression: test rows of the chronological split of rows with
  0 <= ttc_hours <= 1000; actual = ttc_hours, predicted = last_pr_update;
* classification: test rows of the split of all feature rows; label = merged,
  score = the author's merge rate, predicted = score > 0.5.

The same report functions score trained models (see :mod:`mergewise.plans.training`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.functions import clamp, to_label
from mergewise.plans.datasets import regression_rows, split, with_targets

KEY = ["repo", "number"]


def scored_regression(features: DataFrame) -> DataFrame:
    rows = split(regression_rows(features).select(*KEY, "created_at", "ttc_hours", "last_pr_update"))
    return rows.filter(F.col("split") == "test").select(
        *KEY, F.col("ttc_hours").alias("actual"), F.col("last_pr_update").cast("double").alias("predicted")
    )


def scored_merges(features: DataFrame) -> DataFrame:
    """The classification scoring for both parts of the split."""
    rows = split(with_targets(features).select(*KEY, "created_at", "merged", "merge_proportion"))
    return rows.select(
        *KEY,
        "split",
        F.col("merged").cast("int").alias("label"),
        F.col("merge_proportion").cast("double").alias("score"),
        to_label("merge_proportion").alias("predicted"),
    )


def scored_classification(features: DataFrame) -> DataFrame:
    return scored_merges(features).filter(F.col("split") == "test").drop("split")


def scored_multitask(features: DataFrame) -> DataFrame:
    """Test rows of the multitask split with p = merge rate clamped to [0, 1]
    and q = ln(1 + max(last_pr_update, 0)) as the log-hours prediction."""
    rows = split(
        regression_rows(features).select(*KEY, "created_at", "merged", "log_ttc_hours", "merge_proportion", "last_pr_update")
    )
    return rows.filter(F.col("split") == "test").select(
        *KEY,
        F.col("merged").cast("int").alias("label_merged"),
        "log_ttc_hours",
        clamp("merge_proportion", 0.0, 1.0).alias("p"),
        F.log1p(F.greatest(F.col("last_pr_update").cast("double"), F.lit(0.0))).alias("q"),
    )


def multitask_metrics(df: DataFrame, label: str, prob: str, log_actual: str, log_pred: str) -> DataFrame:
    """Merge head: confusion counts, accuracy, precision, recall, F1 of class 1
    (threshold 0.5); time head: MSE and MAE in hours (expm1 of both)."""
    pred = to_label(prob)
    y = F.col(label)
    ha, hp = F.expm1(F.col(log_actual)), F.expm1(F.col(log_pred))
    agg = df.agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
        F.avg((ha - hp) * (ha - hp)).alias("mse_hours"),
        F.avg(F.abs(ha - hp)).alias("mae_hours"),
    )
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    prec = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    rec = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    acc = F.coalesce(F.try_divide(tp + tn, n), F.lit(0.0))
    named = [
        ("tn", tn), ("fp", fp), ("fn", fn), ("tp", tp), ("accuracy", acc), ("precision_1", prec),
        ("recall_1", rec), ("f1_1", f1), ("mse_hours", F.col("mse_hours")), ("mae_hours", F.col("mae_hours")),
    ]
    cells = F.array(*[F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in named])
    return agg.select(F.explode(cells).alias("m")).select("m.metric", "m.value")
