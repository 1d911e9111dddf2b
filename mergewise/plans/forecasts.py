"""Forecasts for open PRs, and the comparisons by which a model is chosen.

All jobs start from the crawl feature table. Times are predicted on the log
scale and returned in hours by ``expm1``, unclipped; predictions that overflow
are counted and left out of the errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.metrics import evaluation as ev
from mergewise.models import linear, mllib
from mergewise.models.grouped import predict_by_group
from mergewise.operators.ordered import global_rank
from mergewise.operators.prep import Preprocessor, balanced_weights, polynomial_terms
from mergewise.operators.quantiles import exact_quantiles
from mergewise.plans import datasets, reports
from mergewise.plans.crawl import valid_ttc
from mergewise.session import materialize

KEY = ["repo", "number"]


def score_open_prs(closed: DataFrame, opened: DataFrame) -> DataFrame:
    """Merge probability and hours to close of every open PR.

    ``closed`` is the feature table to learn from, ``opened`` has the features
    known at opening. Gaps take the closed PRs' medians.
    """
    cols = datasets.CLASSIFICATION_FEATURES
    rows = datasets.with_targets(closed).withColumn("label", F.col("merged").cast("int"))
    rows = materialize(rows.select("label", "ttc_hours", "log_ttc_hours", *cols))
    prep = Preprocessor.fit(rows, rows, cols)
    train = prep.transform(rows)
    # A tight tolerance: the probabilities are those at the minimum, whatever the number of partitions.
    merging = mllib.fit_logistic(balanced_weights(train, "label"), cols, "label", "weight", tol=1e-12)
    closing = linear.fit_ridge(valid_ttc(train, 0.0, datasets.TTC_CAP), cols, "log_ttc_hours")
    scored = mllib.predict(merging, prep.transform(opened), cols, output="merged")
    return closing.transform(scored).select(
        *KEY, F.col("probability").alias("merge_probability"), F.expm1("prediction").alias("predicted_hours")
    )


def compare_ttc_models(features: DataFrame) -> DataFrame:
    """Errors in hours of four time-to-close models on the same test rows:
    the train median, ridge, least squares on degree-2 terms, and a forest."""
    cols = datasets.feature_lists(features)["all"]
    labels = ["ttc_hours", "log_ttc_hours"]
    filled = materialize(datasets.prepare(datasets.regression_rows(features), cols, labels, scale=False).rows)
    terms = polynomial_terms(cols)
    expanded = filled.select("split", *labels, *[c.alias(n) for n, c in terms])
    in_train, in_test = F.col("split") == "train", F.col("split") == "test"

    def scaled(rows: DataFrame, names: Sequence[str]) -> DataFrame:
        return Preprocessor.fit(rows, rows.filter(in_train), names, impute=False).transform(rows)

    plain, names = scaled(filled, cols), [n for n, _ in terms]
    wide = scaled(expanded, names)
    median = exact_quantiles(filled.filter(in_train), "ttc_hours", [0.5]).first()["value"]
    ridge = linear.fit_ridge(plain.filter(in_train), cols, "log_ttc_hours")
    poly = linear.fit_least_squares(wide.filter(in_train), names, "log_ttc_hours")
    forest = mllib.fit_forest_regressor(plain.filter(in_train), cols, "log_ttc_hours")
    hours = F.expm1("prediction")
    scored = {
        "median": filled.filter(in_test).select("ttc_hours", F.lit(median).alias("predicted")),
        "ridge": ridge.transform(plain.filter(in_test)).select("ttc_hours", hours.alias("predicted")),
        "poly": poly.transform(wide.filter(in_test)).select("ttc_hours", hours.alias("predicted")),
        "forest": mllib.predict(forest, plain.filter(in_test), cols).select("ttc_hours", hours.alias("predicted")),
    }
    every = None
    for name, rows in scored.items():
        rows = rows.select(F.lit(name).alias("model"), F.col("ttc_hours").alias("actual"), "predicted")
        every = rows if every is None else every.unionByName(rows)
    return ev.finite_summary(materialize(every), ["model"]).select("model", "n", "non_finite", "mae", "rmse", "r2")


def train_ttc_per_repo(features: DataFrame, alpha: float = 1.0) -> DataFrame:
    """A ridge model of each repository's own, trained on its first 80% of PRs and
    tested on the rest. Repositories with a single PR are left out."""
    cols = datasets.feature_lists(features)["all"]
    rows = datasets.regression_rows(features).select(*KEY, "created_at", "ttc_hours", "log_ttc_hours", *cols)
    ranked = global_rank(rows, [F.col("created_at").asc_nulls_last(), F.col("number").asc()], count_as="n", group_cols=["repo"])
    ranked = ranked.filter(F.col("n") > 1).withColumn("train_rows", F.floor(F.col("n") * 0.8))
    ranked = ranked.withColumn("split", F.when(F.col("rank") <= F.col("train_rows"), "train").otherwise("test"))
    scored = predict_by_group(ranked.drop("n", "rank", "created_at", "number"), "repo", cols, "log_ttc_hours", [alpha])
    scored = materialize(
        scored.select("repo", "train_rows", F.col("ttc_hours").alias("actual"), F.expm1("prediction").alias("predicted"))
    )
    return ev.finite_summary(scored, ["repo", "train_rows"]).select(
        "repo", "train_rows", F.col("n").alias("test_rows"), "non_finite", "mae", "rmse", "r2"
    )


def tune_ridge_ttc(features: DataFrame, alphas: Sequence[float] = (0.1, 1.0, 10.0), folds: int = 5) -> DataFrame:
    """Mean absolute error in hours of each ridge penalty on time-ordered folds.

    A fold is tested on rows that follow all its train rows. ``chosen`` marks
    the penalty with the lowest mean error, the larger one if equal. Fewer
    rows than ``folds`` + 1 give no output.
    """
    cols = datasets.feature_lists(features)["all"]
    rows = datasets.regression_rows(features).select(*KEY, "created_at", "ttc_hours", "log_ttc_hours", *cols)
    ranked = datasets.split(rows).drop("split", "created_at", *KEY)
    n = ranked.count()
    size = n // (folds + 1)
    fold = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")
    dealt = ranked.select("*", fold).withColumn("train_rows", F.lit(n) - (folds + 1 - F.col("fold")) * F.lit(size))
    dealt = dealt.filter(F.col("rank") <= F.col("train_rows") + size).withColumn(
        "split", F.when(F.col("rank") <= F.col("train_rows"), "train").otherwise("test")
    )
    scored = predict_by_group(dealt.drop("rank"), "fold", cols, "log_ttc_hours", alphas, medians_on="train")
    if not size:
        scored = scored.limit(0)
    errors = materialize(
        scored.groupBy("alpha", "fold").agg(
            F.first("train_rows").cast("bigint").alias("train_rows"),
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(F.col("ttc_hours") - F.expm1("prediction"))).alias("mae"),
        )
    )
    best = errors.groupBy("alpha").agg(F.avg("mae").alias("mean")).orderBy("mean", F.desc("alpha")).first()
    return errors.withColumn("chosen", F.col("alpha") == F.lit(best["alpha"] if best else None))


def choose_merge_threshold(features: DataFrame) -> DataFrame:
    """The merge-score threshold with the best F1 on the earlier PRs (the highest
    if equal), and how it does on the later ones beside the usual 0.5."""
    scored = reports.scored_merges(features)

    def ratio(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    counts = ev.score_counts(scored.filter(F.col("split") == "train"))
    f1 = ratio(2 * F.col("tp"), F.col("tp") + F.col("fp") + F.col("P"))
    best = counts.agg(F.max(F.struct(f1.alias("f1"), "score")).alias("best")).first()["best"]
    threshold = F.lit(best["score"] if best else None).cast("double")
    merged, chosen, usual = F.col("label") == 1, F.col("score") >= threshold, F.col("predicted") == 1
    later = scored.filter(F.col("split") == "test").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(merged).alias("merged"),
        F.count_if(chosen).alias("found"),
        F.count_if(chosen & merged).alias("hits"),
        F.count_if(usual).alias("usual"),
        F.count_if(usual & merged).alias("usual_hits"),
    )
    return later.select(
        threshold.alias("threshold"),
        F.lit(best["f1"] if best else None).cast("double").alias("train_f1"),
        "n",
        ratio(F.col("hits"), F.col("found")).alias("precision"),
        ratio(F.col("hits"), F.col("merged")).alias("recall"),
        ratio(2 * F.col("hits"), F.col("found") + F.col("merged")).alias("f1"),
        ratio(2 * F.col("usual_hits"), F.col("usual") + F.col("merged")).alias("default_f1"),
    )
