"""The crawl feature table on a worked example of invented PRs."""

from __future__ import annotations

import math

from mergewise.plans import crawl
from mergewise.sources.schemas import CONTRIBUTORS, PR_DETAILS, PR_LIST, PR_REVIEWS


def _t(hhmm: str, zone: str = "Z") -> str:
    return f"2024-01-01T{hhmm}:00{zone}"


def test_worked_example(spark):
    # Invented PRs: 3 is open, 4 has no author, 5 has no details.
    prs = [
        ("r", 1, "closed", "fix", "a", None, _t("00:00"), _t("02:00"), _t("01:30"), _t("01:30")),
        ("r", 2, "closed", "ab", "a", "x\r\ny", _t("08:00", "+08:00"), _t("12:00"), _t("12:00"), None),
        ("r", 3, "open", "c", "a", "z", _t("03:00"), _t("03:00"), None, None),
        ("r", 4, "closed", "d", None, "z", _t("04:00"), _t("05:00"), _t("05:00"), _t("05:00")),
        ("r", 5, "closed", "e", "a", "z", _t("06:00"), _t("07:00"), _t("07:00"), _t("07:00")),
    ]
    details = [p + (p[9] is not None, 0, 0, 1, 10 * p[1], p[1], 1) for p in prs[:4]]
    reviews = [(11, "b", "", _t("00:30"), 1, "r"), (12, "b", "", _t("01:00"), 1, "r"), (13, "b", "", None, 1, "r")]
    contributors = [("b", 5, "r")]
    df = crawl.crawled_features(
        spark.createDataFrame(prs, PR_LIST),
        spark.createDataFrame(details, PR_DETAILS),
        spark.createDataFrame(reviews, PR_REVIEWS),
        spark.createDataFrame(contributors, CONTRIBUTORS),
    )
    rows = {r.number: r for r in df.collect()}
    assert sorted(rows) == [1, 2]
    one, two = rows[1], rows[2]
    assert (one.title_length, one.body_length, one.merged, one.last_pr_update, one.contributions) == (3, 0, True, 2.0, 0)
    assert one.last_comment_update == 1.0 and math.isclose(one.merge_proportion, 2 / 3)
    assert (two.title_length, two.body_length, two.merged, two.last_pr_update, two.contributions) == (2, 4, False, 12.0, 0)
    assert two.last_comment_update is None and math.isclose(two.merge_proportion, 2 / 3)
    assert two.created_at.hour == 0
