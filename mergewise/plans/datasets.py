"""Model-ready datasets built from the crawl feature table.

Three sets share one recipe - target, row filter, feature list, median
imputation, chronological 80/20 split, z-score scaling with train statistics:

* regression: log time to close, twelve features (durations included);
* classification: merged, the seven features known when a PR opens;
* multitask: both targets on rows with a valid time to close.

Medians are taken over all rows of the set by default (``impute_on='train'``
takes them over the train split only, which avoids look-ahead).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.functions import hours_between, safe_log1p
from mergewise.operators.ordered import chronological_split
from mergewise.operators.prep import Preprocessor, numeric_features
from mergewise.plans.crawl import valid_ttc

TARGETS = ["ttc_hours", "log_ttc_hours"]
FUTURE = ["last_pr_update", "last_comment_update", "log_last_pr_update", "log_last_comment_update"]
CLASSIFICATION_FEATURES = [
    "title_length",
    "body_length",
    "merge_proportion",
    "additions",
    "deletions",
    "changed_files",
    "contributions",
]
TTC_CAP = 1000.0


def with_targets(features: DataFrame) -> DataFrame:
    """Add time to close, its log and the logs of both durations; cast merged to 0/1."""
    return features.withColumns(
        {
            "ttc_hours": hours_between("created_at", "closed_at"),
        }
    ).withColumns(
        {
            "log_ttc_hours": safe_log1p("ttc_hours"),
            "log_last_pr_update": safe_log1p("last_pr_update"),
            "log_last_comment_update": safe_log1p("last_comment_update"),
            "merged": F.col("merged").cast("int"),
        }
    )


def log_duration_features(features: DataFrame) -> DataFrame:
    """Rows with both times present and a non-negative time to close."""
    rows = with_targets(features).filter(
        F.col("created_at").isNotNull() & F.col("closed_at").isNotNull() & (F.col("ttc_hours") >= 0)
    )
    return rows.select("repo", "number", "ttc_hours", "log_ttc_hours", "log_last_pr_update", "log_last_comment_update")


def feature_lists(features: DataFrame) -> dict[str, list[str]]:
    """Model features derived from the schema: numeric columns in column order
    minus the key and targets ('all'), and minus later activity ('at_open')."""
    schema = with_targets(features).schema
    every = numeric_features(schema, exclude=["number", *TARGETS])
    return {"all": every, "at_open": [c for c in every if c not in FUTURE]}


def feature_column_list(spark: SparkSession, features: DataFrame) -> DataFrame:
    lists = feature_lists(features)
    rows = [(variant, name, i) for variant, cols in lists.items() for i, name in enumerate(cols)]
    return spark.createDataFrame(rows, "variant string, feature string, position int")


def regression_rows(features: DataFrame, hi: float | None = TTC_CAP) -> DataFrame:
    """Crawl feature rows with targets, restricted to 0 <= ttc_hours <= hi."""
    return valid_ttc(with_targets(features), 0.0, hi)


def split(df: DataFrame) -> DataFrame:
    """Chronological 80/20 split by created_at (nulls last), repo, number."""
    return chronological_split(df, "created_at", ("repo", "number"), 0.8)


@dataclass
class Prepared:
    """A split, imputed and scaled dataset together with its preprocessing."""

    rows: DataFrame
    prep: Preprocessor
    label_cols: list[str]


def prepare(
    rows: DataFrame,
    features: list[str],
    label_cols: list[str],
    impute_on: str = "all",
    scale: bool = True,
    key: tuple[str, ...] = ("repo", "number"),
    time_col: str = "created_at",
) -> Prepared:
    """Split ``rows`` chronologically, fit medians and scaler, apply them.

    The split rows are materialised once (by the global-order step), so the
    statistics and the returned rows see the same data.
    """
    keep = [*key, time_col, *label_cols, *features]
    splitted = chronological_split(rows.select(*keep), time_col, key[-2:] if len(key) > 1 else key, 0.8)
    train = splitted.filter(F.col("split") == "train")
    impute_rows = splitted if impute_on == "all" else train
    prep = Preprocessor.fit(impute_rows, train, features, scale=scale)
    return Prepared(prep.transform(splitted), prep, label_cols)


def regression_dataset(features: DataFrame, impute_on: str = "all", hi: float | None = TTC_CAP) -> Prepared:
    rows = regression_rows(features, hi)
    cols = feature_lists(features)["all"]
    return prepare(rows, cols, ["ttc_hours", "log_ttc_hours"], impute_on=impute_on)


def classification_dataset(features: DataFrame, impute_on: str = "all") -> Prepared:
    rows = with_targets(features).withColumn("label", F.col("merged").cast("int"))
    return prepare(rows, CLASSIFICATION_FEATURES, ["label"], impute_on=impute_on)


def multitask_dataset(features: DataFrame, impute_on: str = "all") -> Prepared:
    rows = regression_rows(features).withColumn("label_merged", F.col("merged").cast("int"))
    return prepare(rows, CLASSIFICATION_FEATURES, ["label_merged", "log_ttc_hours"], impute_on=impute_on)


#: What the workbook knows of a PR besides later activity.
PROJECT_FEATURES = [
    "additions", "deletions", "title_length", "body_length", "files_added", "files_deleted", "files_updated",
    "changes_per_week", "merge_proportion",
]


def project_dataset(curated: DataFrame) -> DataFrame:
    """One project's curated rows with valid times, both targets and prepared features.

    Gaps are filled with medians over all rows, or 0 where a feature has no
    value; the first 80% by creation time and number are for training, and
    their mean and deviation scale the features.
    """
    rows = valid_ttc(curated.withColumn("ttc_hours", hours_between("created_at", "closed_at")), 0.0, TTC_CAP)
    targets = [F.col("merged").cast("int").alias("label_merged"), F.log1p("ttc_hours").alias("log_ttc_hours")]
    split_rows = chronological_split(rows.select("project_id", "number", "created_at", *targets, *PROJECT_FEATURES), "created_at", ("number",))
    medians = Preprocessor.fit_medians(split_rows, PROJECT_FEATURES)
    filled = Preprocessor(PROJECT_FEATURES, {c: m or 0.0 for c, m in medians.items()}, scale=False).impute(split_rows)
    scaler = Preprocessor.fit(filled, filled.filter(F.col("split") == "train"), PROJECT_FEATURES, impute=False)
    return scaler.transform(filled).select("project_id", "number", "split", "label_merged", "log_ttc_hours", *PROJECT_FEATURES)


def output(prepared: Prepared, key: tuple[str, ...] = ("repo", "number")) -> DataFrame:
    """Rows as key, split, labels, features (all features as double)."""
    p = prepared
    return p.rows.select(
        *key,
        "split",
        *p.label_cols,
        *[F.col(c).cast("double").alias(c) for c in p.prep.features],
    )
