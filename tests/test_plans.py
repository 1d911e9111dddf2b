"""Physical-plan checks: the table plans stay in the JVM and push work to the scan."""

from __future__ import annotations

import pytest

from mergewise.plans import crawl, datasets, jobs
from mergewise.sources.tables import Tables
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, sf_dir("sf0.01"))


def test_closed_filter_and_columns_reach_the_scan(spark, tables):
    df = crawl.closed_pr_durations(tables.pr_list)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(state,closed)" in text
    details = crawl.latest_pr_details(tables.pr_details)._jdf.queryExecution().executedPlan().toString()
    assert "body:string" not in details and "title:string" not in details


def test_dataset_plan_has_no_python(spark):
    p = datasets.regression_dataset(jobs.features_frame(spark, sf_dir("sf0.01")))
    text = _plan(datasets.output(p))
    assert not any(node in text for node in PYTHON_NODES)


def test_split_reads_no_text(spark):
    text = _plan(jobs.features_frame(spark, sf_dir("sf0.01"), text=False))
    assert "body:string" not in text and "title:string" not in text
