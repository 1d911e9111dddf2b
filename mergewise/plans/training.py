"""Training recipes: data preparation, a model, test-set scoring and reports.

Every recipe splits chronologically (80/20), imputes medians, scales with the
train rows' statistics and scores the test rows. Predictions of the time to
close are returned in hours (``expm1`` of the log-scale output, unclipped);
merge predictions as a probability and a 0/1 class (probability > 0.5).

A recipe returns a :class:`Trained` holding the prediction DataFrame and its
reports (small DataFrames) so a job can write them next to the model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.functions import safe_log1p, to_label
from mergewise.metrics import evaluation as ev
from mergewise.models import bagging, linear, mllib
from mergewise.operators.prep import Preprocessor, balanced_weights, polynomial_terms
from mergewise.operators.profile import kernel_density
from mergewise.plans import datasets, workbook
from mergewise.plans.crawl import valid_ttc

CRAWL_KEY = ("repo", "number")
WB_KEY = ("project_id", "number")
REPORT_FEATURES = [
    "title_length",
    "body_length",
    "merge_proportion",
    "last_pr_update",
    "additions",
    "deletions",
    "changed_files",
    "contributions",
    "last_comment_update",
]


@dataclass
class Trained:
    predictions: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)
    model: object = None
    prep: Preprocessor | None = None


def _coefficients(spark: SparkSession, model: linear.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.coefficient_rows(), "feature string, coefficient double, abs_coefficient double")


def top_coefficients(coefs: DataFrame, k: int) -> DataFrame:
    """The ``k`` features with the largest absolute coefficient, intercept excluded."""
    body = coefs.filter(F.col("feature") != "(intercept)")
    return mllib.top_k(body, "abs_coefficient", k).select("rank", "feature", "coefficient", "abs_coefficient")


def _hours_report(pred: DataFrame) -> dict[str, DataFrame]:
    """Errors in hours, and how many predictions overflowed on the way back from log hours."""
    finite = F.abs("predicted") < float("inf")
    return {
        "metrics": ev.regression_summary(pred),
        "metrics_by_range": ev.metrics_by_range(pred),
        "non_finite": pred.agg(F.count_if(~finite).alias("non_finite")),
    }


# --- workbook recipes -------------------------------------------------------------


def workbook_rows(wide: DataFrame) -> DataFrame:
    """Wide rows with UTC creation time, hours to close and its log."""
    rows = workbook.with_ttc(wide).filter(F.col("created_ts").isNotNull() & F.col("closed_ts").isNotNull())
    return rows.withColumn("log_ttc_hours", safe_log1p("ttc_hours"))


def _workbook_split(rows: DataFrame, features: list[str], labels: list[str], impute_rows: DataFrame | None = None):
    keep = [*WB_KEY, "created_ts", *labels, *features]
    split = datasets.chronological_split(rows.select(*keep), "created_ts", WB_KEY, 0.8)
    return split


def train_ridge_ttc(spark: SparkSession, wide: DataFrame, alpha: float = 1.0) -> Trained:
    rows = valid_ttc(workbook_rows(wide), 0.0, None)
    features = workbook.wide_features(wide)
    split = _workbook_split(rows, features, ["ttc_hours", "log_ttc_hours"])
    train = split.filter(F.col("split") == "train")
    prep = Preprocessor.fit(split, train, features)
    data = prep.transform(split)
    model = linear.fit_ridge(data.filter(F.col("split") == "train"), features, "log_ttc_hours", alpha)
    test = model.transform(data.filter(F.col("split") == "test"))
    pred = test.select(*WB_KEY, F.col("ttc_hours").alias("actual"), F.expm1("prediction").alias("predicted"))
    coefs = _coefficients(spark, model)
    reports = {**_hours_report(pred), "top_coefficients": top_coefficients(coefs, 10), "coefficients": coefs}
    return Trained(pred, reports, model, prep)


def _poly_rows(wide: DataFrame, base: list[str]):
    rows = valid_ttc(workbook_rows(wide), 0.0, 1000.0)
    return rows, base


def poly_dataset(wide: DataFrame, base: list[str]):
    """Rows with 0 <= TTC <= 1000, gaps filled with all-row medians, degree-2
    terms, split and scaled with the train terms' statistics."""
    rows, base = _poly_rows(wide, base)
    filler = Preprocessor.fit(rows, None, base, scale=False)
    filled = filler.impute(rows)
    terms = polynomial_terms(base)
    names = [n for n, _ in terms]
    expanded = filled.select(*WB_KEY, "created_ts", "ttc_hours", "log_ttc_hours", *[c.alias(n) for n, c in terms])
    split = datasets.chronological_split(expanded, "created_ts", WB_KEY, 0.8)
    train = split.filter(F.col("split") == "train")
    scaler = Preprocessor.fit(split, train, names, impute=False)
    scaler.extra = {"base": list(base), "base_medians": filler.medians}
    return scaler.transform(split), names, filler, scaler


def ols_poly_coefficients(spark: SparkSession, wide: DataFrame, base: list[str] | None = None) -> DataFrame:
    base = base or ["additions", "deletions", "title_length"]
    data, names, _, _ = poly_dataset(wide, base)
    model = linear.fit_least_squares(data.filter(F.col("split") == "train"), names, "log_ttc_hours")
    return _coefficients(spark, model).select("feature", "coefficient")


def train_poly_ttc(spark: SparkSession, wide: DataFrame) -> Trained:
    base = workbook.wide_features(wide)
    data, names, filler, scaler = poly_dataset(wide, base)
    model = linear.fit_least_squares(data.filter(F.col("split") == "train"), names, "log_ttc_hours")
    test = model.transform(data.filter(F.col("split") == "test"))
    pred = test.select(*WB_KEY, F.col("ttc_hours").alias("actual"), F.expm1("prediction").alias("predicted"))
    coefs = _coefficients(spark, model)
    reports = {**_hours_report(pred), "top_coefficients": top_coefficients(coefs, 15)}
    return Trained(pred, reports, model, scaler)


def _classification_output(test: DataFrame, key) -> DataFrame:
    return test.select(
        *key,
        F.col("label").cast("int").alias("actual"),
        F.col("probability").cast("double").alias("probability"),
        to_label("probability").alias("predicted"),
    )


def _logistic(spark: SparkSession, data: DataFrame, features: list[str], key, max_iter: int):
    train = balanced_weights(data.filter(F.col("split") == "train"), "label", "weight")
    model = mllib.fit_logistic(train, features, "label", "weight", C=1.0, max_iter=max_iter)
    test = mllib.predict(model, data.filter(F.col("split") == "test"), features)
    coefs = linear.LinearModel(features, model.coefficients.toArray().tolist(), float(model.intercept))
    return model, _classification_output(test, key), _coefficients(spark, coefs)


def train_logistic_merge(spark: SparkSession, wide: DataFrame, max_iter: int = 3000) -> Trained:
    rows = workbook.with_ttc(wide).filter(F.col("state") == "closed").withColumn("label", F.col("merged").cast("int"))
    rows = rows.filter(F.col("label").isNotNull())
    features = workbook.wide_features(wide)
    split = _workbook_split(rows, features, ["label"])
    prep = Preprocessor.fit(split, split.filter(F.col("split") == "train"), features)
    data = prep.transform(split)
    model, pred, coefs = _logistic(spark, data, features, WB_KEY, max_iter)
    reports = {
        "confusion_matrix": ev.confusion_matrix(pred, "actual", "predicted"),
        "classification_report": ev.classification_report(pred, "actual", "predicted"),
        "top_coefficients": top_coefficients(coefs, 10),
    }
    return Trained(pred, reports, model, prep)


# --- crawl recipes ---------------------------------------------------------------


def merge_rows(features: DataFrame) -> DataFrame:
    """All crawl feature rows with the merge label."""
    return datasets.with_targets(features).withColumn("label", F.col("merged").cast("int"))


def _crawl_classification_data(features: DataFrame, cols: list[str]):
    p = datasets.prepare(merge_rows(features), cols, ["label"])
    return p.rows, p.prep


def train_logistic_report_merge(spark: SparkSession, features: DataFrame, max_iter: int = 1000) -> Trained:
    data, prep = _crawl_classification_data(features, REPORT_FEATURES)
    model, pred, coefs = _logistic(spark, data, REPORT_FEATURES, CRAWL_KEY, max_iter)
    scored = pred.select("actual", F.col("probability").alias("score"))
    test_rows = data.filter(F.col("split") == "test")
    reports = {
        "roc_curve": ev.roc_curve(scored, "actual", "score"),
        "roc_auc": ev.roc_auc(scored, "actual", "score"),
        "pr_curve": ev.pr_curve(scored, "actual", "score"),
        "pr_auc": ev.pr_auc(scored, "actual", "score"),
        "class_distribution": test_rows.groupBy("label").count(),
        "majority_baseline": test_rows.agg(
            F.count(F.lit(1)).alias("rows"),
            F.when(F.count_if(F.col("label") == 1) >= F.count_if(F.col("label") == 0), 1).otherwise(0).alias("majority_label"),
            F.try_divide(
                F.greatest(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)), F.count(F.lit(1))
            ).alias("baseline_accuracy"),
        ),
        "binary_metrics": ev.binary_metrics(pred, "actual", "predicted"),
    }
    return Trained(pred, reports, model, prep)


def train_forest_merge(
    spark: SparkSession, features: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = mllib.TREE_DEPTH
) -> Trained:
    data, prep = _crawl_classification_data(features, REPORT_FEATURES)
    train = balanced_weights(data.filter(F.col("split") == "train"), "label", "weight")
    model = mllib.fit_forest_classifier(train, REPORT_FEATURES, "label", "weight", trees=trees, seed=seed, max_depth=max_depth)
    test = mllib.predict(model, data.filter(F.col("split") == "test"), REPORT_FEATURES)
    pred = _classification_output(test, CRAWL_KEY)
    scored = pred.select("actual", F.col("probability").alias("score"))
    imp = mllib.importances(spark, model, REPORT_FEATURES)
    reports = {
        "confusion_matrix": ev.confusion_matrix(pred, "actual", "predicted"),
        "roc_auc": ev.roc_auc(scored, "actual", "score"),
        "pr_auc": ev.pr_auc(scored, "actual", "score"),
        "top_importances": mllib.top_k(imp, "importance", 10).select("rank", "feature", "importance"),
        "probability_density": kernel_density(pred, "probability", "actual"),
    }
    return Trained(pred, reports, model, prep)


def forest_oob_score(features: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = mllib.TREE_DEPTH) -> DataFrame:
    """Out-of-bag R^2 of a bootstrap forest on the log time to close (train rows)."""
    p = datasets.regression_dataset(features)
    train = p.rows.filter(F.col("split") == "train")
    return bagging.oob_score(train, p.prep.features, "log_ttc_hours", CRAWL_KEY, trees=trees, seed=seed, max_depth=max_depth)


def train_forest_ttc(
    spark: SparkSession,
    features: DataFrame,
    trees: int = 100,
    seed: int = 42,
    with_oob: bool = True,
    max_depth: int = mllib.TREE_DEPTH,
) -> Trained:
    p = datasets.regression_dataset(features)
    cols = p.prep.features
    train = p.rows.filter(F.col("split") == "train")
    model = mllib.fit_forest_regressor(train, cols, "log_ttc_hours", trees, seed, max_depth)
    test = mllib.predict(model, p.rows.filter(F.col("split") == "test"), cols)
    pred = test.select(*CRAWL_KEY, F.col("ttc_hours").alias("actual"), F.expm1("prediction").alias("predicted"))
    imp = mllib.importances(spark, model, cols)
    reports = {
        **_hours_report(pred),
        "top_importances": mllib.top_k(imp, "importance", 10).select("rank", "feature", "importance"),
    }
    if with_oob:
        reports["oob_score"] = bagging.oob_score(
            train, cols, "log_ttc_hours", CRAWL_KEY, trees=trees, seed=seed, max_depth=max_depth
        )
    return Trained(pred, reports, model, p.prep)


def ridge_coefficients(spark: SparkSession, features: DataFrame, alpha: float = 1.0) -> DataFrame:
    p = datasets.regression_dataset(features)
    model = linear.fit_ridge(p.rows.filter(F.col("split") == "train"), p.prep.features, "log_ttc_hours", alpha)
    return _coefficients(spark, model)
