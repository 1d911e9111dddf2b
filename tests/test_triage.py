"""Reports on open PRs, the backlog and the time to close, on small made-up repositories."""

from __future__ import annotations

from datetime import date

import pytest

from mergewise.plans import triage

PRS = "repo string, number long, state string, created_at string, updated_at string, closed_at string, merged_at string"


def test_conflicts_between_open_prs(spark):
    rows = [("r", k, state, "2024-01-01", "2024-01-01", None, None) for k, state in enumerate(["open", "open", "open", "closed", "open", "open"], 1)]
    files = [("r", 1, "x"), ("r", 1, "y"), ("r", 1, "y"), ("r", 2, "y"), ("r", 3, "z"), ("r", 4, "z"), ("r", 6, "y"), ("s", 3, "y")]
    prs, changed = spark.createDataFrame(rows, PRS), spark.createDataFrame(files, "repo string, pr_number long, filename string")
    found = {r["number"]: (r["files"], r["conflicts"]) for r in triage.conflicting_open_prs(prs, changed).collect()}
    assert found == {1: (2, [2, 6]), 2: (1, [1, 6]), 3: (1, []), 5: (0, []), 6: (1, [1, 2])}


def test_open_prs_lengthen_the_time_to_close(spark):
    rows = [
        ("r", 1, "closed", "2024-01-01T00:00:00Z", "2024-01-01T02:00:00Z", "2024-01-01T02:00:00Z", None),
        ("r", 2, "closed", "2024-01-01T00:00:00Z", "2024-01-01T06:00:00Z", "2024-01-01T06:00:00Z", None),
        ("r", 3, "open", "2024-01-01T02:00:00Z", "2024-01-01T02:00:00Z", None, None),
        ("s", 1, "open", "2024-01-01T00:00:00Z", "2024-01-01T02:00:00Z", None, None),
    ]
    found = {r["repo"]: tuple(r)[1:] for r in triage.time_to_close_with_open_prs(spark.createDataFrame(rows, PRS)).collect()}
    assert found == {"r": (3, 1, 6.0, 1.0, 1.0), "s": (1, 1, None, 0.0, 0.0)}
    assert triage.time_to_close_with_open_prs(spark.createDataFrame([], PRS)).count() == 0


def test_backlog_carries_over_quiet_months(spark):
    rows = [
        ("r", 1, "closed", "2024-01-31T00:00:00Z", "2024-04-01", "2024-04-01T00:00:00Z", "2024-04-01T00:00:00Z"),
        ("r", 2, "open", "2024-02-28T00:00:00Z", "2024-02-28", None, None),
        ("r", 3, "closed", "2024-02-10T00:00:00Z", "2024-02-10", "2024-02-09T00:00:00Z", None),
    ]
    found = sorted(tuple(r)[1:] for r in triage.monthly_backlog(spark.createDataFrame(rows, PRS)).collect())
    assert found == [
        (date(2024, 1, 1), 1, 0, 0, 1, 1.0),
        (date(2024, 2, 1), 2, 1, 0, 2, pytest.approx((30 + 2) / 2)),
        (date(2024, 3, 1), 0, 0, 0, 2, pytest.approx((61 + 33) / 2)),
        (date(2024, 4, 1), 0, 1, 1, 1, pytest.approx(63.0)),
    ]
