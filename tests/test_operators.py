"""Single operators on small invented rows, against worked answers or brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergewise.functions import hours_between, safe_log1p, text_length, to_label, to_utc
from mergewise.metrics import evaluation as ev
from mergewise.models.cross import cross_layers_column
from mergewise.operators.dedup import latest_by, top_n_per_group
from mergewise.operators.ordered import chronological_split, global_rank, running_totals
from mergewise.operators.prep import Preprocessor, balanced_weights, polynomial_terms
from mergewise.operators.quantiles import approx_quantiles, exact_medians, exact_quantiles
from mergewise.plans.crawl import valid_ttc


def test_to_utc_honours_offsets(spark):
    df = spark.createDataFrame(
        [("2024-01-01T08:00:00+08:00",), ("2024-01-01T00:00:00Z",), ("2023-12-31T19:00:00-05:00",), (None,), ("junk",)],
        "s string",
    )
    got = [r[0] for r in df.select(to_utc("s")).collect()]
    assert got[:3] == [dt.datetime(2024, 1, 1)] * 3
    assert got[3] is None and got[4] is None


def test_to_utc_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10T08:30:00+08:00",)], "s string")
    before = df.select(to_utc("s")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        during = df.select(to_utc("s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == during == dt.datetime(2024, 3, 10, 0, 30)


def test_hours_are_fractional_and_signed(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00Z", "2024-01-01T01:30:00Z")], "a string, b string")
    r = df.select(hours_between(to_utc("a"), to_utc("b")), hours_between(to_utc("b"), to_utc("a"))).first()
    assert r[0] == 1.5 and r[1] == -1.5


def test_lengths_logs_and_labels(spark):
    # Invented text: emoji with a zero-width joiner, CR LF, blanks.
    df = spark.createDataFrame([(" a\r\n\U0001F468‍\U0001F469 ", 0.5, -1.0), (None, 0.51, float("inf"))], "t string, p double, x double")
    rows = df.select(text_length("t"), text_length("t", True), to_label("p"), safe_log1p("x")).collect()
    assert rows[0][0] == 8 and rows[1][0] is None and rows[1][1] == 0
    assert [r[2] for r in rows] == [0, 1]
    assert rows[0][3] is None and rows[1][3] is None


def test_valid_ttc_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (1000.0,), (1000.1,), (None,)], "ttc_hours double")
    assert sorted(r[0] for r in valid_ttc(df).collect()) == [0.0, 1000.0]
    assert len(valid_ttc(df, 0.0, None).collect()) == 3


def test_median_imputation_uses_interpolated_median(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    prep = Preprocessor.fit(df, None, ["x"], scale=False)
    assert prep.medians["x"] == 2.5
    assert sorted(r[0] for r in prep.impute(df).collect()) == [1.0, 2.0, 2.5, 2.5, 3.0, 10.0]


def test_scaler_uses_population_std_and_guards_constants(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    test = spark.createDataFrame([(3.0, 7.0)], "a double, b double")
    prep = Preprocessor.fit(train, train, ["a", "b"])
    r = prep.transform(test).first()
    assert r["a"] == 1.0 and r["b"] == 2.0


def test_polynomial_terms_order_and_names(spark):
    df = spark.createDataFrame([(2.0, 3.0, 5.0)], "a double, b double, c double")
    terms = polynomial_terms(["a", "b", "c"])
    assert [n for n, _ in terms] == ["a", "b", "c", "a^2", "a b", "a c", "b^2", "b c", "c^2"]
    assert list(df.select(*[c for _, c in terms]).first()) == [2, 3, 5, 4, 6, 10, 9, 15, 25]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "y int")
    w = {(r.y, round(r.weight, 9)) for r in balanced_weights(df, "y").collect()}
    assert w == {(1, round(2 / 3, 9)), (0, 2.0)}


def test_split_breaks_time_ties_by_key(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("r", n, t) for n in [9, 3, 5, 1, 7, 2, 8, 4, 6]], "repo string, number long, created_at timestamp_ntz")
    s = chronological_split(df)
    train = sorted(r.number for r in s.filter("split = 'train'").collect())
    assert train == [1, 2, 3, 4, 5, 6, 7]


def test_global_rank_with_a_hot_key_matches_brute_force(spark):
    rng = random.Random(7)
    # A third of the invented rows share one timestamp; nulls sort last.
    rows = []
    for i in range(3000):
        t = dt.datetime(2020, 1, 1) if i % 3 == 0 else dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randint(0, 500))
        rows.append(("hot" if i % 2 else f"r{i % 7}", i, None if i % 97 == 0 else t))
    df = spark.createDataFrame(rows, "repo string, number long, created_at timestamp_ntz").repartition(5)
    got = {(r.repo, r.number): r.rank for r in global_rank(df, [F.col("created_at").asc_nulls_last(), F.col("repo"), F.col("number")]).collect()}
    want = sorted(rows, key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0], r[1]))
    assert got == {(r[0], r[1]): i + 1 for i, r in enumerate(want)}


def test_running_totals_restart_per_group(spark):
    rows = [("g1" if i < 50 else "g2", i, i % 4) for i in range(80)]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    out = running_totals(df, [F.col("i")], {"s": F.col("v")}, group_cols=["g"], num_partitions=6).collect()
    for r in out:
        mine = [x for x in rows if x[0] == r.g and x[1] <= r.i]
        assert r.s_cum == sum(x[2] for x in mine)
        assert r.s_total == sum(x[2] for x in rows if x[0] == r.g)


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([np.full(400, 5.0), rng.normal(size=600), [np.nan, np.inf]])
    groups = ["a" if i % 3 else "b" for i in range(len(vals))]
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, vals)], "g string, v double")
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.99], ["g"]).collect()}
    for g in "ab":
        x = np.array([v for gg, v in zip(groups, vals) if gg == g and np.isfinite(v)])
        for p in [0.1, 0.25, 0.5, 0.99]:
            assert math.isclose(got[(g, p)], float(np.quantile(x, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_medians_report_empty_features(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    rows = {r.feature: (r.present, r.median) for r in exact_medians(df, ["a", "b"]).collect()}
    assert rows == {"a": (2, 1.5), "b": (0, None)}


def test_approx_quantiles_are_within_rank_error(spark):
    vals = list(range(1000))
    df = spark.createDataFrame([("r", float(v)) for v in vals], "repo string, v double")
    for r in approx_quantiles(df, "v", [0.1, 0.5, 0.9], ["repo"]).collect():
        assert r.n == 1000 and abs(r.value - math.ceil(r.p * 1000)) <= 10


def test_latest_by_and_top_n_match_brute_force(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.4 else f"r{rng.randint(0, 20)}", rng.randint(0, 300), rng.randint(0, 10**6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "repo string, number long, ts long")
    got = {(r.repo, r.number): r.ts for r in latest_by(df, ["repo", "number"], [F.col("ts")]).collect()}
    want = {}
    for repo, number, ts in rows:
        want[(repo, number)] = max(ts, want.get((repo, number), -1))
    assert got == want
    top = top_n_per_group(df, ["repo"], [F.col("ts").desc(), F.col("number").desc()], 3, salt_cols=["number", "ts"])
    got_top = sorted((r.repo, r.ts, r.number) for r in top.collect())
    by = {}
    for repo, number, ts in rows:
        by.setdefault(repo, []).append((ts, number))
    want_top = sorted((repo, ts, n) for repo, v in by.items() for ts, n in sorted(v, reverse=True)[:3])
    assert got_top == want_top


def test_cross_layer_example(spark):
    df = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    assert df.select(cross_layers_column(F.col("x"), [([0.5, 0.25], [0.0, 1.0])])).first()[0] == [2.0, 5.0]


def test_regression_metrics_guards(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, predicted double")
    assert ev.regression_summary(df).first()["r2"] == 0.0
    perfect = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "actual double, predicted double")
    assert ev.regression_summary(perfect).first()["r2"] == 1.0
    assert ev.regression_summary(perfect.limit(1)).first()["r2"] is None


def test_ttc_bands_start_inclusive(spark):
    df = spark.createDataFrame([(24.0, 0.0), (168.0, 0.0), (720.0, 0.0)], "actual double, predicted double")
    assert sorted(r.band for r in ev.metrics_by_range(df).collect()) == ["1-7d", "30d+", "7-30d"]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame([(1, 0.9, 1), (0, 0.9, 1), (1, 0.4, 0), (0, 0.1, 0)], "label int, score double, predicted int")


def test_classification_worked_example(spark, scored):
    assert sorted(tuple(r) for r in ev.confusion_matrix(scored).collect()) == [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 1)]
    assert math.isclose(ev.roc_auc(scored).first()[0], 0.625)
    assert math.isclose(ev.pr_auc(scored).first()[0], 2 / 3)
    curve = sorted((r.point, r.fpr, r.tpr) for r in ev.roc_curve(scored).collect())
    assert curve[0][1:] == (0.0, 0.0) and curve[-1][1:] == (1.0, 1.0)
    report = {r.row_name: r for r in ev.classification_report(scored).collect()}
    assert report["accuracy"].f1 == 0.5 and report["macro avg"].support == 4


def test_roc_auc_is_the_rank_probability(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 20))) for _ in range(500)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(ev.roc_auc(df).first()[0], want, rel_tol=1e-12)
    assert ev.roc_auc(df.filter("label = 1")).first()[0] is None


def test_roc_curve_drops_only_collinear_points(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = [(r.fpr, r.tpr) for r in sorted(ev.roc_curve(df).collect(), key=lambda r: r.point)]
    P = sum(y for y, _ in rows)
    N = len(rows) - P
    pts = [(0, 0)]
    for s in sorted({s for _, s in rows}, reverse=True):
        pts.append((sum(1 for y, v in rows if v >= s and y == 0), sum(1 for y, v in rows if v >= s and y == 1)))
    keep = [pts[0]] + [
        pts[i] for i in range(1, len(pts) - 1)
        if (pts[i][0] - pts[i - 1][0], pts[i][1] - pts[i - 1][1]) != (pts[i + 1][0] - pts[i][0], pts[i + 1][1] - pts[i][1])
    ] + [pts[-1]]
    assert got == [(fp / N, tp / P) for fp, tp in keep]


def test_grouped_order_without_broadcast_gives_the_same_result(spark):
    rows = [("g1" if i % 3 else "g2", i, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    with_broadcast = sorted(tuple(r) for r in exact_quantiles(df, "v", [0.25, 0.5], ["g"]).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        without = sorted(tuple(r) for r in exact_quantiles(df, "v", [0.25, 0.5], ["g"]).collect())
        ranked = global_rank(df, [F.col("i")], group_cols=["g"]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert with_broadcast == without
    for g in ("g1", "g2"):
        mine = sorted(r.i for r in ranked if r.g == g)
        assert [r["rank"] for r in sorted((r for r in ranked if r.g == g), key=lambda r: r.i)] == list(range(1, len(mine) + 1))


def test_utc_times_are_zone_less_and_hours_ignore_daylight_saving(spark):
    df = spark.createDataFrame([("2016-03-06T21:10:46Z", "2016-07-31T19:23:19Z")], "a string, b string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = df.select(to_utc("a").alias("a"), hours_between(to_utc("a"), to_utc("b")).alias("h"))
        assert out.schema["a"].dataType.simpleString() == "timestamp_ntz"
        got = out.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.a == dt.datetime(2016, 3, 6, 21, 10, 46)
    assert math.isclose(got.h, (dt.datetime(2016, 7, 31, 19, 23, 19) - dt.datetime(2016, 3, 6, 21, 10, 46)).total_seconds() / 3600)
