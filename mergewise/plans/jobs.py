"""Runnable jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the stored tables (``<root>/<name>.parquet``).
Jobs that write tables put them under the session's output folder (see
:mod:`mergewise.session`). Every job reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewise.functions import hours_between
from mergewise.metrics import evaluation as ev
from mergewise.models.cross import cross_layers_column
from mergewise.models.mllib import TREE_DEPTH
from mergewise.operators import profile
from mergewise.operators.prep import Preprocessor
from mergewise.operators.prep import balanced_weights as _weights
from mergewise.operators.prep import polynomial_terms as _poly
from mergewise.operators.quantiles import approx_medians, approx_quantiles, exact_medians
from mergewise.plans import crawl, datasets, forecasts, ingest, recipes, reports, training, triage, workbook
from mergewise.plans.crawl import valid_ttc
from mergewise.session import materialize, output_dir, run_folder
from mergewise.sources import responses as R
from mergewise.streaming import ingest as streams
from mergewise.sources.csv import read_csv, write_csv
from mergewise.sources.schemas import PR_LIST, TABLES
from mergewise.sources.storage import exists, input_fingerprint
from mergewise.sources.tables import Tables, read_project, table_path, write_by_project

KEY = ["repo", "number"]
WB_KEY = ["project_id", "number"]


# --- facts from the crawl tables ---------------------------------------------


def closed_pr_durations(spark: SparkSession, root: str) -> DataFrame:
    return crawl.closed_pr_durations(Tables(spark, root).pr_list)


def valid_ttc_filter(spark: SparkSession, root: str) -> DataFrame:
    return crawl.valid_ttc_filter(Tables(spark, root).pr_list)


def author_merge_rate(spark: SparkSession, root: str) -> DataFrame:
    return crawl.author_merge_rate(Tables(spark, root).pr_list)


def contributions_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl.contributions_lookup(t.pr_list, t.contributors)


def last_review_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl.last_review_hours(t.pr_list, t.pr_reviews)


def text_lengths(spark: SparkSession, root: str) -> DataFrame:
    return crawl.text_lengths(Tables(spark, root).pr_list)


def latest_pr_details(spark: SparkSession, root: str) -> DataFrame:
    return crawl.latest_pr_details(Tables(spark, root).pr_details)


def per_repo_summary(spark: SparkSession, root: str) -> DataFrame:
    return crawl.per_repo_summary(Tables(spark, root).pr_list)


def history_at_opening(spark: SparkSession, root: str) -> DataFrame:
    return crawl.history_at_opening(Tables(spark, root).pr_list)


def conflicting_open_prs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return triage.conflicting_open_prs(t.pr_list, t.pr_files)


def monthly_backlog(spark: SparkSession, root: str) -> DataFrame:
    return triage.monthly_backlog(Tables(spark, root).pr_list)


def time_to_close_with_open_prs(spark: SparkSession, root: str) -> DataFrame:
    return triage.time_to_close_with_open_prs(Tables(spark, root).pr_list)


def newcomer_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return triage.newcomer_retention(t.pr_info, t.pr_comment_info)


def pr_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return crawl.pr_file_stats(Tables(spark, root).pr_files)


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return crawl.reviewer_activity(t.pr_list, t.pr_reviews)


def approx_ttc_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate time-to-close percentiles per repository (bounded sketch per repo)."""
    d = crawl.closed_pr_durations(Tables(spark, root).pr_list).filter(F.col("ttc_hours") >= 0)
    return approx_quantiles(d, "ttc_hours", [0.1, 0.25, 0.5, 0.75, 0.9, 0.99], group_cols=["repo"])


# --- the crawl feature table ---------------------------------------------------


def features_frame(spark: SparkSession, root: str, text: bool = True) -> DataFrame:
    """The crawl feature table as a lazy plan (nothing written); without ``text`` no lengths."""
    t = Tables(spark, root)
    return crawl.crawled_features(t.pr_list, t.pr_details, t.pr_reviews, t.contributors, text)


def crawled_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table, write it sorted by (repo, number), read it back."""
    out = run_folder(spark, "crawled_features")
    features_frame(spark, root).orderBy(*KEY).write.mode("overwrite").parquet(table_path(out, "features"))
    return spark.read.parquet(table_path(out, "features"))


def first_rows_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    cols = ["repo", "number", "title_length", "body_length", "merged", "merge_proportion", "additions",
            "contributions", "last_comment_update"]
    return features_frame(spark, root).select(*cols).orderBy(*KEY).limit(n)


def log_duration_features(spark: SparkSession, root: str) -> DataFrame:
    return datasets.log_duration_features(features_frame(spark, root))


def feature_column_list(spark: SparkSession, root: str) -> DataFrame:
    return datasets.feature_column_list(spark, features_frame(spark, root))


def _regression_feature_rows(spark: SparkSession, root: str):
    f = features_frame(spark, root)
    return datasets.regression_rows(f), datasets.feature_lists(f)["all"]


def feature_medians(spark: SparkSession, root: str) -> DataFrame:
    rows, cols = _regression_feature_rows(spark, root)
    return exact_medians(rows, cols)


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    rows, cols = _regression_feature_rows(spark, root)
    return approx_medians(rows, cols)


def median_imputation(spark: SparkSession, root: str, impute_on: str = "all") -> DataFrame:
    rows, cols = _regression_feature_rows(spark, root)
    if impute_on == "train":
        fit_rows = datasets.split(rows).filter(F.col("split") == "train")
    else:
        fit_rows = rows
    prep = Preprocessor.fit(fit_rows, None, cols, scale=False)
    return prep.impute(rows).select(*KEY, *[F.col(c).cast("double").alias(c) for c in cols])


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.regression_rows(features_frame(spark, root, text=False)).select(*KEY, "created_at")
    return datasets.split(rows).select(*KEY, F.col("rank").cast("bigint").alias("rank"), "split")


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.split(datasets.regression_rows(features_frame(spark, root, text=False)).select(*KEY, "created_at"))
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    f = features_frame(spark, root, text=False)
    ncols = len(datasets.feature_lists(f)["all"])
    f = materialize(f.select(*KEY, "created_at", "closed_at"))
    valid = valid_ttc(f.withColumn("ttc_hours", hours_between("created_at", "closed_at")), 0.0, datasets.TTC_CAP)
    parts = datasets.split(valid.select(*KEY, "created_at"))
    loaded = f.agg(F.lit("loaded").alias("stage"), F.count(F.lit(1)).alias("rows"))
    valid_n = valid.agg(F.lit("valid").alias("stage"), F.count(F.lit(1)).alias("rows"))
    by_split = parts.groupBy(F.col("split").alias("stage")).agg(F.count(F.lit(1)).alias("rows"))
    out = loaded.unionByName(valid_n).unionByName(by_split)
    return out.select("stage", F.col("rows").cast("bigint"), F.lit(ncols).cast("int").alias("columns"))


def _regression(spark: SparkSession, root: str) -> datasets.Prepared:
    return datasets.regression_dataset(features_frame(spark, root))


def zscore_scaling(spark: SparkSession, root: str) -> DataFrame:
    p = _regression(spark, root)
    return p.rows.select(*KEY, "split", *[F.col(c).cast("double").alias(c) for c in p.prep.features])


def regression_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The time-to-close set; its feature list, medians and scaler are stored
    next to the written rows under the output folder."""
    p = _regression(spark, root)
    out = run_folder(spark, "regression_dataset")
    p.prep.save(spark, f"{out}/preprocessing")
    rows = p.rows.select(
        *KEY,
        "split",
        "ttc_hours",
        "log_ttc_hours",
        *[F.col(c).cast("double").alias(c) for c in p.prep.features],
    )
    rows.write.mode("overwrite").parquet(table_path(out, "rows"))
    return spark.read.parquet(table_path(out, "rows"))


def classification_dataset(spark: SparkSession, root: str) -> DataFrame:
    return datasets.output(datasets.classification_dataset(features_frame(spark, root)))


def multitask_dataset(spark: SparkSession, root: str) -> DataFrame:
    return datasets.output(datasets.multitask_dataset(features_frame(spark, root)))


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    f = datasets.with_targets(features_frame(spark, root, text=False)).select(*KEY, "created_at", F.col("merged").cast("boolean"))
    train = datasets.split(f).filter(F.col("split") == "train")
    return _weights(train, "merged").select(*KEY, "merged", F.col("weight").cast("double"))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    """Split and merge label of the classification set's rows."""
    rows = features_frame(spark, root, text=False).select(*KEY, "created_at", F.col("merged").cast("int").alias("label"))
    return datasets.split(rows).select("split", "label")


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    rows = _labels(spark, root)
    both = rows.unionByName(rows.withColumn("split", F.lit("all")))
    counts = both.groupBy("split", "label").agg(F.count(F.lit(1)).alias("count"))
    sizes = both.groupBy("split").agg(F.count(F.lit(1)).alias("__n"))
    return counts.join(sizes, "split").select(
        "split", F.col("label").cast("int"), F.col("count").cast("bigint"), (F.col("count") / F.col("__n")).alias("share")
    )


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    rows = _labels(spark, root).filter(F.col("split") == "test")
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("ones"),
        F.count_if(F.col("label") == 0).alias("zeros"),
    )
    maj = F.when(F.col("ones") >= F.col("zeros"), F.lit(1)).otherwise(F.lit(0))
    return agg.select(
        F.col("rows").cast("bigint"),
        maj.cast("int").alias("majority_label"),
        F.try_divide(F.greatest("ones", "zeros"), F.col("rows")).cast("double").alias("baseline_accuracy"),
    )


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    rows, cols = _regression_feature_rows(spark, root)
    return profile.describe(rows, ["ttc_hours", *cols])


def ttc_histogram(spark: SparkSession, root: str) -> DataFrame:
    rows = datasets.regression_rows(features_frame(spark, root))
    series = {"hours": rows.select(F.col("ttc_hours").alias("value")), "log": rows.select(F.col("log_ttc_hours").alias("value"))}
    return profile.histogram(series, 50, label="scale")


def cross_layer_transform(spark: SparkSession, root: str, layers: int = 3) -> DataFrame:
    """Three feature-crossing layers with built weights w_l[i] = (i + l) / 100
    and b_l[i] = (-1)^i * 0.1 over the scaled opening-time features."""
    p = datasets.classification_dataset(features_frame(spark, root))
    d = len(p.prep.features)
    weights = [([(i + l) / 100.0 for i in range(d)], [(-1) ** i * 0.1 for i in range(d)]) for l in range(1, layers + 1)]
    x0 = F.array(*[F.col(c).cast("double") for c in p.prep.features])
    return p.rows.select(*KEY, cross_layers_column(x0, weights).alias("crossed"))


# --- fixed-score reports --------------------------------------------------------


def _scored_regression(spark, root):
    return reports.scored_regression(features_frame(spark, root))


def _scored_classification(spark, root):
    return reports.scored_classification(features_frame(spark, root))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.regression_summary(_scored_regression(spark, root))


def metrics_by_ttc_range(spark: SparkSession, root: str) -> DataFrame:
    return ev.metrics_by_range(_scored_regression(spark, root))


def residuals(spark: SparkSession, root: str) -> DataFrame:
    return ev.residuals(_scored_regression(spark, root), KEY)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(_scored_classification(spark, root))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.binary_metrics(_scored_classification(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(_scored_classification(spark, root))


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    return ev.threshold_counts(_scored_classification(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_curve(_scored_classification(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.roc_auc(_scored_classification(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return ev.pr_curve(_scored_classification(spark, root))


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    return ev.pr_auc(_scored_classification(spark, root))


def mean_loss(spark: SparkSession, root: str) -> DataFrame:
    s = reports.scored_multitask(features_frame(spark, root))
    return ev.mean_losses(s, "label_merged", "p", "log_ttc_hours", "q")


def multitask_report(spark: SparkSession, root: str) -> DataFrame:
    s = reports.scored_multitask(features_frame(spark, root))
    return reports.multitask_metrics(s, "label_merged", "p", "log_ttc_hours", "q")


def error_histograms(spark: SparkSession, root: str) -> DataFrame:
    res = ev.residuals(_scored_regression(spark, root), KEY)
    sc = _scored_classification(spark, root)
    series = {
        "residual": res.select(F.col("residual").alias("value")),
        "abs_error": res.select(F.col("abs_error").alias("value")),
        "score": sc.select(F.col("score").alias("value")),
    }
    return profile.histogram(series, 30, label="series")


def probability_density(spark: SparkSession, root: str) -> DataFrame:
    f = features_frame(spark, root)
    return profile.kernel_density(f, "merge_proportion", "merged", points=200)


# --- workbook tables ----------------------------------------------------------------


def wide_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workbook.wide_table(t.pr_info, t.pr_features, t.author_features)


def curated_features_frame(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    t = Tables(spark, root)
    return workbook.curated_features(t.pr_info, t.pr_features, t.author_features, t.pr_comment_info, how=how)


def curated_features(spark: SparkSession, root: str, how: str = "inner") -> DataFrame:
    """Build the workbook feature table, write it sorted by (project_id, number), read it back."""
    out = run_folder(spark, "curated_features")
    curated_features_frame(spark, root, how).orderBy(*WB_KEY).write.mode("overwrite").parquet(table_path(out, "features"))
    return spark.read.parquet(table_path(out, "features"))


def last_comment_hours(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return workbook.last_comment_hours(t.pr_info, t.pr_comment_info)


def project_multitask_dataset(spark: SparkSession, root: str, project_id: int = 7000001) -> DataFrame:
    """The joint merge and time-to-close set of one project of the workbook.

    The feature rows of all projects are stored by project first, as a nightly
    job would; the dataset then reads only what is stored for its project.
    """
    out = run_folder(spark, "curated_features_by_project")
    write_by_project(curated_features_frame(spark, root), out, "features", "project_id")
    rows = read_project(spark, out, "features", "project_id", project_id)
    return datasets.project_dataset(rows)


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return workbook.missing_counts(wide_table(spark, root))


def polynomial_terms(spark: SparkSession, root: str) -> DataFrame:
    """Degree-2 terms of additions, deletions and title_length per workbook PR,
    gaps filled with medians over all rows, as (term, position, value) rows."""
    wide = wide_table(spark, root)
    cols = ["additions", "deletions", "title_length"]
    prep = Preprocessor.fit(wide, None, cols, scale=False)
    filled = prep.impute(wide)
    terms = _poly(cols)
    cells = F.array(
        *[F.struct(F.lit(name).alias("term"), F.lit(i).alias("position"), col.alias("value")) for i, (name, col) in enumerate(terms)]
    )
    return filled.select(*WB_KEY, F.explode(cells).alias("t")).select(
        *WB_KEY, "t.term", F.col("t.position").cast("int").alias("position"), F.col("t.value").cast("double").alias("value")
    )



# --- stored API responses ---------------------------------------------------------


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).api_responses


def response_validation(spark: SparkSession, root: str) -> DataFrame:
    return R.response_validation(_responses(spark, root))


def explode_response_pages(spark: SparkSession, root: str) -> DataFrame:
    return R.explode_response_pages(_responses(spark, root))


def pr_list_from_responses(spark: SparkSession, root: str, state: str = "all", limit: int | None = None) -> DataFrame:
    return R.pr_list_from_responses(_responses(spark, root), state=state, limit=limit)


def pr_details_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return R.pr_details_from_responses(_responses(spark, root))


def pr_files_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return R.pr_files_from_responses(_responses(spark, root))


def pr_reviews_from_responses(spark: SparkSession, root: str) -> DataFrame:
    return R.pr_reviews_from_responses(_responses(spark, root))


def file_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.file_status_counts(_responses(spark, root))


def crawl_gaps(spark: SparkSession, root: str) -> DataFrame:
    return R.crawl_gaps(_responses(spark, root))


def review_milestones(spark: SparkSession, root: str) -> DataFrame:
    return R.review_milestones(_responses(spark, root))


def contributors_from_responses(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    return R.contributors_from_responses(_responses(spark, root), limit=limit)


def crawl_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write the five crawl tables and the quarantine; return rows per table."""
    return ingest.crawl_ingest(spark, _responses(spark, root), run_folder(spark, "crawl_ingest"))


def resume_crawl_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Restartable ingest into a folder named after the input, so a rerun
    after a stop resumes the same output."""
    responses = _responses(spark, root)
    out = f"{output_dir(spark)}/resume_crawl_ingest/{input_fingerprint(responses)}"
    return ingest.resume_crawl_ingest(spark, responses, out)


def crawl_to_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the responses, then build and write the feature table from the
    written crawl tables."""
    out = run_folder(spark, "crawl_to_feature_table")
    ingest.crawl_ingest(spark, _responses(spark, root), out)
    t = Tables(spark, out)
    names = {n: t[n] if _written(spark, out, n) else spark.createDataFrame([], schemas_of(n)) for n in
             ("pr_list", "pr_details", "pr_reviews", "contributors")}
    features = crawl.crawled_features(names["pr_list"], names["pr_details"], names["pr_reviews"], names["contributors"])
    features.orderBy(*KEY).write.mode("overwrite").parquet(table_path(out, "features"))
    return spark.read.parquet(table_path(out, "features"))


def _written(spark: SparkSession, out: str, name: str) -> bool:
    return exists(spark, table_path(out, name))


def schemas_of(name: str):
    return TABLES[name]


def incremental_crawl_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the responses fetched before the midpoint of the fetch times,
    then merge the later ones; return the merged, listed PR details.

    The merge log (inserted / updated / unchanged keys) is written next to
    the merged state.
    """
    responses = _responses(spark, root)
    bounds = responses.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if bounds["lo"] is None:
        cut = None
    else:
        cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return incremental_upsert_at(spark, responses, cut)


def incremental_upsert_at(spark: SparkSession, responses: DataFrame, cut) -> DataFrame:
    """Load the responses fetched before ``cut`` into a bucketed store, merge
    the later ones, and return the merged details of listed PRs."""
    store = ingest.IncrementalStore(spark, run_folder(spark, "incremental_crawl_upsert"))
    if cut is None:
        store.load(responses)
    else:
        store.load(responses.filter(F.col("fetched_at") < F.lit(cut)))
        store.upsert(responses.filter(F.col("fetched_at") >= F.lit(cut)))
    return store.listed_details().select(
        "repo", "number", "state", "updated_at", "closed_at", "merged_at", "merged", "comments", "commits",
        "additions", "deletions", "changed_files",
    )


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write pr_list as header CSV and read it back with its declared schema."""
    path = f"{run_folder(spark, 'csv_round_trip')}/pr_list.csv"
    src = Tables(spark, root).pr_list
    if not write_csv(src, path):
        return spark.createDataFrame([], PR_LIST)
    return read_csv(spark, path, PR_LIST)


# --- classical models ---------------------------------------------------------------


def _finish(spark: SparkSession, name: str, trained: training.Trained) -> DataFrame:
    """Write a recipe's reports next to its predictions and return the predictions."""
    out = run_folder(spark, name)
    for report, df in trained.reports.items():
        df.write.mode("overwrite").parquet(table_path(out, report))
    return trained.predictions


def train_ridge_ttc(spark: SparkSession, root: str) -> DataFrame:
    return _finish(spark, "train_ridge_ttc", training.train_ridge_ttc(spark, wide_table(spark, root)))


def train_poly_ttc(spark: SparkSession, root: str) -> DataFrame:
    return _finish(spark, "train_poly_ttc", training.train_poly_ttc(spark, wide_table(spark, root)))


def train_logistic_merge(spark: SparkSession, root: str) -> DataFrame:
    return _finish(spark, "train_logistic_merge", training.train_logistic_merge(spark, wide_table(spark, root)))


def train_logistic_report_merge(spark: SparkSession, root: str) -> DataFrame:
    t = training.train_logistic_report_merge(spark, features_frame(spark, root))
    return _finish(spark, "train_logistic_report_merge", t)


def train_forest_merge(spark: SparkSession, root: str, max_depth: int = TREE_DEPTH) -> DataFrame:
    """``max_depth`` may go up to 30, the most that Spark's trees allow."""
    t = training.train_forest_merge(spark, features_frame(spark, root), max_depth=max_depth)
    return _finish(spark, "train_forest_merge", t)


def train_forest_ttc(spark: SparkSession, root: str, max_depth: int = TREE_DEPTH) -> DataFrame:
    """``max_depth`` may go up to 30, the most that Spark's trees allow."""
    t = training.train_forest_ttc(spark, features_frame(spark, root), max_depth=max_depth)
    return _finish(spark, "train_forest_ttc", t)


def top_importances(spark: SparkSession, root: str) -> DataFrame:
    t = training.train_forest_ttc(spark, features_frame(spark, root), with_oob=False)
    return t.reports["top_importances"]


def forest_oob_score(spark: SparkSession, root: str) -> DataFrame:
    return training.forest_oob_score(features_frame(spark, root))


def ridge_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return training.ridge_coefficients(spark, features_frame(spark, root))


def top_coefficients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return training.top_coefficients(ridge_coefficients(spark, root), k)


def ols_poly_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return training.ols_poly_coefficients(spark, wide_table(spark, root))


# --- forecasts and model choice ---------------------------------------------------------


def score_open_prs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    opened = crawl.open_pr_features(t.pr_list, t.pr_details, t.contributors)
    return forecasts.score_open_prs(features_frame(spark, root), opened)


def compare_ttc_models(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.compare_ttc_models(features_frame(spark, root))


def train_ttc_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.train_ttc_per_repo(features_frame(spark, root))


def tune_ridge_ttc(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.tune_ridge_ttc(features_frame(spark, root))


def choose_merge_threshold(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.choose_merge_threshold(features_frame(spark, root, text=False))


# --- saved models -----------------------------------------------------------------


def evaluate_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the time-to-close forest, then load it as a later run
    would and score the test rows with the saved medians and features."""
    path = run_folder(spark, "evaluate_saved_model")
    trained = training.train_forest_ttc(spark, features_frame(spark, root), with_oob=False)
    recipes.save_classical(trained, path)
    scored = recipes.evaluate_classical(spark, root, "forest_reg", path)
    return scored.select(*KEY, F.col("predicted").alias("prediction"))


# --- streaming ----------------------------------------------------------------------


def streaming_response_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored responses (files under ``api_responses.parquet``) into
    flat review rows; returns the table after all available input."""
    out = run_folder(spark, "streaming_response_ingest")
    queries = streams.start_review_ingest(spark, table_path(root, "api_responses"), out, f"{out}/_checkpoints")
    streams.run_to_end(queries)
    return streams.streamed_reviews(spark, out)


def streaming_review_latency(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review rows against the static PR list; returns per-PR review
    counts and hours to the latest review after all available input."""
    out = run_folder(spark, "streaming_review_latency")
    q = streams.start_review_latency(spark, table_path(root, "pr_reviews"), out, f"{out}/_checkpoint")
    streams.run_to_end(q)
    return streams.streamed_latency(spark, out, Tables(spark, root).pr_list)
