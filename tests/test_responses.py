"""Validation of stored responses, and what later fetches change. All responses are made up."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from mergewise.plans import crawl, jobs
from mergewise.sources.schemas import API_RESPONSES, PR_REVIEWS
from mergewise.sources.tables import Tables
from mergewise.streaming import ingest as streams
from tests.conftest import sf_dir

START = dt.datetime(2026, 1, 1)
PR = {"number": 7, "state": "closed", "title": "t", "created_at": "2026-01-01T00:00:00Z", "updated_at": "2026-01-02T00:00:00Z"}


def responses(spark, rows):
    """Rows of (endpoint, PR number, body or value), fetched one minute apart."""
    full = [
        (k, endpoint, "o/r", number, 1, 200, START + dt.timedelta(minutes=k), body if isinstance(body, str) else json.dumps(body))
        for k, (endpoint, number, body) in enumerate(rows)
    ]
    return spark.createDataFrame(full, API_RESPONSES)


def test_pending_review_submitted_later(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    prs = Tables(spark, sf_dir("sf0.001")).pr_list.limit(1).withColumn("created_at", F.lit("2026-01-01T00:00:00Z"))
    pr = prs.first()
    for k, time in enumerate([None, "2026-01-01T03:00:00Z"]):
        row = {"id": 1, "submitted_at": time, "pr_number": pr["number"], "repo": pr["repo"]}
        spark.createDataFrame([tuple(row.get(c) for c in PR_REVIEWS.names)], PR_REVIEWS).write.parquet(f"{base}/in/part_{k}")
        streams.run_to_end(streams.start_review_latency(spark, f"{base}/in/part_*", f"{base}/out", f"{base}/ck"))
    assert [tuple(r)[2:] for r in streams.streamed_latency(spark, f"{base}/out", prs).collect()] == [(1, 3.0)]
    assert streams.streamed_reviews(spark, f"{base}/none").count() == 0


def test_the_split_does_not_read_texts(spark):
    rows = jobs.datasets.regression_rows(jobs.features_frame(spark, sf_dir("sf0.01"), text=False)).select("repo", "number", "created_at")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "title:string" not in plan and "body:string" not in plan
    t = Tables(spark, sf_dir("sf0.01"))
    whole = crawl.crawled_features(t.pr_list, t.pr_details, t.pr_reviews, t.contributors)._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in whole.splitlines() if "Aggregate" in line and "title_length" in line]
    assert shuffled and not any("title#" in line or "body#" in line for line in shuffled)


def test_hours_reports_count_overflowed_predictions(spark):
    from mergewise.plans.training import _hours_report

    rows = [(1.0, 2.0), (1.0, float("inf")), (1.0, float("nan")), (3.0, -1.0)]
    found = _hours_report(spark.createDataFrame(rows, "actual double, predicted double"))
    assert found["non_finite"].first()[0] == 2
