"""Forecasts and model choice against plain NumPy computations over the same features."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mergewise.plans import datasets, forecasts, jobs
from mergewise.sources.tables import Tables
from tests.conftest import sf_dir


def _ridge(x, y, alpha=1.0):
    xc = x - x.mean(0)
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ (y - y.mean()))
    return w, y.mean() - x.mean(0) @ w


def _filled_and_scaled(rows, train, known):
    medians = known.median().fillna(0.0)
    rows, train = rows.fillna(medians), train.fillna(medians)
    spread = train.std(ddof=0).where(lambda s: s > 1e-12, 1.0)
    return ((rows - train.mean()) / spread).to_numpy(), ((train - train.mean()) / spread).to_numpy()


def _errors(actual, predicted):
    ok = np.isfinite(predicted)
    a, p = actual[ok], predicted[ok]
    sse, sst = ((a - p) ** 2).sum(), ((a - a.mean()) ** 2).sum() if len(a) else 0.0
    r2 = np.nan if len(a) < 2 else (float(sse == 0) if sst == 0 else 1 - sse / sst)
    return int((~ok).sum()), np.abs(a - p).mean() if len(a) else np.nan, r2


@pytest.fixture(scope="module")
def features(spark):
    return jobs.features_frame(spark, sf_dir("sf0.01")).persist()


@pytest.fixture(scope="module")
def rows(features):
    cols = datasets.feature_lists(features)["all"]
    frame = datasets.regression_rows(features).toPandas()
    frame[cols] = frame[cols].astype(float).replace([np.inf, -np.inf], np.nan)
    return frame.sort_values(["created_at", "repo", "number"]).reset_index(drop=True), cols


def test_each_repository_has_a_model_of_its_own(features, rows):
    frame, cols = rows
    got = forecasts.train_ttc_per_repo(features).toPandas().set_index("repo")
    groups = {repo: own for repo, own in frame.groupby("repo") if len(own) > 1}
    assert set(got.index) == set(groups)
    for repo, own in groups.items():
        own = own.sort_values(["created_at", "number"])
        cut = int(len(own) * 0.8)
        test, train = _filled_and_scaled(own[cols][cut:], own[cols][:cut], own[cols])
        w, b = _ridge(train, own["log_ttc_hours"].to_numpy()[:cut])
        with np.errstate(over="ignore"):
            want = _errors(own["ttc_hours"].to_numpy()[cut:], np.expm1(test @ w + b))
        r = got.loc[repo]
        assert (r["train_rows"], r["test_rows"]) == (cut, len(own) - cut)
        assert np.allclose([r["non_finite"], r["mae"], r["r2"]], want, rtol=1e-6, equal_nan=True), repo


def test_penalty_is_chosen_on_later_rows(features, rows):
    frame, cols = rows
    got = forecasts.tune_ridge_ttc(features).toPandas().set_index(["alpha", "fold"])
    n, size, want = len(frame), len(frame) // 6, {}
    for alpha in (0.1, 1.0, 10.0):
        for fold in range(1, 6):
            cut = n - (6 - fold) * size
            part = frame[cols][:cut]
            test, train = _filled_and_scaled(frame[cols][cut : cut + size], part, part)
            w, b = _ridge(train, frame["log_ttc_hours"].to_numpy()[:cut], alpha)
            want[alpha, fold] = np.abs(frame["ttc_hours"][cut : cut + size] - np.expm1(test @ w + b)).mean()
            r = got.loc[alpha, fold]
            assert (r["train_rows"], r["test_rows"]) == (cut, size) and np.isclose(r["mae"], want[alpha, fold])
    means = pd.Series(want).groupby(level=0).mean()
    assert set(got[got["chosen"]].index.get_level_values(0)) == {means.idxmin()} and len(got) == 15


def test_too_few_rows_choose_no_penalty(features):
    assert forecasts.tune_ridge_ttc(features.orderBy("repo", "number").limit(5)).count() == 0


def test_open_prs_are_scored_at_the_minimum_of_both_fits(spark, features):
    cols = datasets.CLASSIFICATION_FEATURES
    t = Tables(spark, sf_dir("sf0.01"))
    got = jobs.score_open_prs(spark, sf_dir("sf0.01")).orderBy("repo", "number").toPandas()
    opened = jobs.crawl.open_pr_features(t.pr_list, t.pr_details, t.contributors).orderBy("repo", "number").toPandas()
    closed = datasets.with_targets(features).toPandas()
    test, train = _filled_and_scaled(opened[cols].astype(float), closed[cols].astype(float), closed[cols].astype(float))
    ok = closed["ttc_hours"].between(0, 1000).to_numpy()
    w, b = _ridge(train[ok], closed["log_ttc_hours"].to_numpy()[ok])
    assert list(got["number"]) == list(opened["number"]) and len(got)
    assert np.allclose(got["predicted_hours"], np.expm1(test @ w + b))

    y, x = closed["merged"].to_numpy(float), np.c_[train, np.ones(len(train))]
    weight = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    beta, penalty = np.zeros(x.shape[1]), np.diag([1.0] * len(cols) + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + penalty, x.T @ (weight * (p - y)) + penalty @ beta)
    assert np.allclose(got["merge_probability"], 1 / (1 + np.exp(-np.c_[test, np.ones(len(test))] @ beta)), atol=1e-6)


def test_open_prs_without_details_or_author_are_kept(spark):
    latest = "2024-01-02T00:00:00Z"
    prs = spark.createDataFrame(
        [
            ("r", 1, "open", "t", None, None, latest, latest, None, None),
            ("r", 2, "open", "t", "a", "b", latest, latest, None, None),
            ("r", 2, "closed", "t", "a", "b", latest, "2024-01-03T00:00:00Z", latest, None),
        ],
        "repo string, number long, state string, title string, user_login string, body string, "
        "created_at string, updated_at string, closed_at string, merged_at string",
    )
    t = Tables(spark, sf_dir("sf0.001"))
    row = jobs.crawl.open_pr_features(prs, t.pr_details, t.contributors).collect()
    assert [(r["number"], r["merge_proportion"], r["additions"], r["contributions"]) for r in row] == [(1, None, None, 0)]


def test_models_are_compared_on_the_same_rows(features, rows):
    frame, cols = rows
    got = forecasts.compare_ttc_models(features).toPandas().set_index("model")
    cut = int(len(frame) * 0.8)
    actual = frame["ttc_hours"].to_numpy()
    assert set(got.index) == {"median", "ridge", "poly", "forest"} and set(got["n"]) == {len(frame) - cut}
    test, train = _filled_and_scaled(frame[cols][cut:], frame[cols][:cut], frame[cols])
    w, b = _ridge(train, frame["log_ttc_hours"].to_numpy()[:cut])
    for model, predicted in (("median", np.full(len(frame) - cut, np.median(actual[:cut]))), ("ridge", np.expm1(test @ w + b))):
        assert np.allclose(got.loc[model, ["non_finite", "mae", "r2"]].astype(float), _errors(actual[cut:], predicted)), model
    assert got.loc["forest", "mae"] < got.loc["median", "mae"] and got.loc["forest", "r2"] > 0


def test_threshold_has_the_best_f1_of_the_earlier_rows(spark, features):
    scored = forecasts.reports.scored_merges(features).toPandas()
    train, test = (scored[scored["split"] == part] for part in ("train", "test"))

    def f1(part, predicted):
        hits = (predicted & (part["label"] == 1)).sum()
        return 2 * hits / max(predicted.sum() + part["label"].sum(), 1)

    best = max((f1(train, train["score"] >= s), s) for s in train["score"].unique())
    got = forecasts.choose_merge_threshold(features).first()
    assert np.allclose([got["train_f1"], got["threshold"]], best) and got["n"] == len(test)
    assert np.isclose(got["f1"], f1(test, test["score"] >= best[1])) and np.isclose(got["default_f1"], f1(test, test["score"] > 0.5))
    none = forecasts.choose_merge_threshold(features.filter(F.lit(False))).first()
    assert none["threshold"] is None and none["n"] == 0 and none["f1"] == 0
