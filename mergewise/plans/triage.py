"""Reports for people who look after a repository's pull requests.

They answer which open PRs get in each other's way, how the backlog grows, how
long PRs really take to close, and how first-time authors fare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.functions import hours_between, to_utc
from mergewise.operators.joins import look_up
from mergewise.operators.ordered import running_totals
from mergewise.operators.quantiles import exact_quantiles
from mergewise.plans.crawl import PR_KEY, latest_prs

RETURN_HOURS = 180 * 24


def conflicting_open_prs(pr_list: DataFrame, pr_files: DataFrame) -> DataFrame:
    """Per open PR: how many files it changes and which other open PRs change one of them.

    PRs with equal sets of files meet once: they are reduced to one row per set,
    and only different sets are joined file by file.
    """
    open_prs = latest_prs(pr_list, ["state"]).filter("state = 'open'").select(*PR_KEY)
    files = pr_files.select("repo", F.col("pr_number").alias("number"), "filename").filter("filename IS NOT NULL")
    changed = files.join(open_prs, PR_KEY, "left_semi").groupBy(*PR_KEY).agg(F.array_sort(F.collect_set("filename")).alias("names"))
    sets = changed.groupBy("repo", "names").agg(F.collect_list("number").alias("numbers"))
    sets = sets.withColumn("set_id", F.sha2(F.to_json("names"), 256))
    listed = sets.select("repo", "set_id", F.explode("names").alias("filename"))
    other = listed.select("repo", "filename", F.col("set_id").alias("other_id"))
    meeting = listed.join(other, ["repo", "filename"]).select("repo", "set_id", "other_id").distinct()
    near = (
        meeting.join(sets.select("repo", F.col("set_id").alias("other_id"), "numbers"), ["repo", "other_id"])
        .groupBy("repo", "set_id")
        .agg(F.array_sort(F.flatten(F.collect_list("numbers"))).alias("near"))
    )
    found = sets.join(near, ["repo", "set_id"]).select(
        "repo", F.explode("numbers").alias("number"), F.size("names").cast("long").alias("files"), "near"
    )
    return open_prs.join(found, PR_KEY, "left").select(
        *PR_KEY,
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce(F.array_remove("near", F.col("number")), F.array().cast("array<bigint>")).alias("conflicts"),
    )


def monthly_backlog(pr_list: DataFrame) -> DataFrame:
    """Per repository and month: PRs opened, closed and merged, and number and median age of those still open.

    A PR counts as closed no earlier than it was opened. Months without any
    event are included up to the repository's last one.
    """
    prs = latest_prs(pr_list, ["created_at", "closed_at", "merged_at"]).filter("created_at IS NOT NULL")
    prs = prs.select(
        "repo",
        "created_at",
        F.trunc("created_at", "month").alias("opened_in"),
        F.trunc(F.when(F.col("closed_at").isNotNull(), F.greatest("created_at", "closed_at")), "month").alias("closed_in"),
        F.col("merged_at").isNotNull().alias("was_merged"),
    )
    span = prs.groupBy("repo").agg(F.min("opened_in").alias("first"), F.greatest(F.max("opened_in"), F.max("closed_in")).alias("last"))
    month = F.expr("interval 1 month")
    months = span.select("repo", F.explode(F.sequence("first", "last", month)).alias("month"))
    opened = prs.groupBy("repo", F.col("opened_in").alias("month")).agg(F.count(F.lit(1)).alias("opened"))
    closed = prs.filter("closed_in IS NOT NULL").groupBy("repo", F.col("closed_in").alias("month")).agg(
        F.count(F.lit(1)).alias("closed"), F.count_if("was_merged").alias("merged")
    )
    # One row for each month at whose end a PR was open.
    until = F.coalesce(F.add_months("closed_in", -1), "last")
    waiting = look_up(prs, span, ["repo"], ["created_at"], how="inner").filter(until >= F.col("opened_in")).select(
        "repo", "created_at", F.explode(F.sequence("opened_in", until, month)).alias("month")
    )
    end = F.add_months("month", 1).cast("timestamp_ntz")
    ages = waiting.select("repo", "month", (hours_between("created_at", end) / 24).alias("days"))
    median = exact_quantiles(ages, "days", [0.5], group_cols=["repo", "month"])
    median = median.select("repo", "month", F.col("n").alias("open_at_end"), F.col("value").alias("median_open_days"))
    key = ["repo", "month"]
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("opened", "closed", "merged", "open_at_end")]
    return months.join(opened, key, "left").join(closed, key, "left").join(median, key, "left").select(*key, *counts, "median_open_days")


def time_to_close_with_open_prs(pr_list: DataFrame) -> DataFrame:
    """Per repository: time to close estimated from closed and open PRs together (Kaplan-Meier).

    An open PR tells that closing takes longer than its age at the latest
    update in the table. Leaving such PRs out makes closing look faster.
    """
    prs = latest_prs(pr_list, ["created_at", "closed_at"])
    latest = F.lit(str(pr_list.agg(F.max(to_utc("updated_at"))).first()[0])).try_cast("timestamp_ntz")
    hours = hours_between("created_at", F.coalesce("closed_at", latest))
    times = (
        prs.select("repo", hours.alias("hours"), F.col("closed_at").isNotNull().alias("over"))
        .filter("hours >= 0")
        .groupBy("repo", "hours")
        .agg(F.count(F.lit(1)).alias("prs"), F.count_if("over").alias("closed"))
    )
    order = [F.col("hours").asc()]
    at_risk = F.col("prs_total") - F.col("prs_cum") + F.col("prs")
    steps = running_totals(times, order, {"prs": F.col("prs")}, ["repo"]).select("repo", "hours", "prs", "closed", at_risk.alias("at_risk"))
    # All that were left closed at once: nothing stays open, and no later time exists.
    last = F.col("closed") == F.col("at_risk")
    log_stay = F.when(last, 0.0).otherwise(F.log1p(-F.col("closed") / F.col("at_risk")))
    curve = running_totals(steps, order, {"log": log_stay}, ["repo"]).withColumn("open_share", F.when(last, 0.0).otherwise(F.exp("log_cum")))

    def closed_by(limit: int):
        return F.coalesce(1 - F.min(F.when(F.col("hours") <= limit, F.col("open_share"))), F.lit(0.0))

    return curve.groupBy("repo").agg(
        F.sum("prs").alias("prs"),
        (F.sum("prs") - F.sum("closed")).alias("open_prs"),
        F.min(F.when((F.round("open_share", 9) <= 0.5) & (F.col("closed") > 0), F.col("hours"))).alias("median_hours"),
        closed_by(7 * 24).alias("closed_7_days"),
        closed_by(30 * 24).alias("closed_30_days"),
    )


def newcomer_retention(pr_info: DataFrame, pr_comment_info: DataFrame) -> DataFrame:
    """Per project and year of authors' first PRs: merged, answered by others, how soon, and authors who came back."""
    prs = pr_info.select("project_id", "author_id", "number", to_utc("created_at").alias("created_at"), "merged")
    author = ["project_id", "author_id"]
    first = prs.groupBy(*author).agg(F.min(F.struct("created_at", "number", "merged")).alias("first")).select(*author, "first.*")
    later = prs.select(*author, F.col("number").alias("next"), F.col("created_at").alias("next_at"))
    soon = (F.col("next") != F.col("number")) & (hours_between("created_at", "next_at") <= RETURN_HOURS)
    back = later.join(first, author).filter(soon).select(*author).distinct().withColumn("came_back", F.lit(True))
    comments = pr_comment_info.select(
        "project_id", F.col("belong_to_PR").alias("number"), F.col("author_id").alias("by"), to_utc("created_at").alias("answered_at")
    )
    answers = (
        comments.join(first, ["project_id", "number"])
        .filter(F.col("by") != F.col("author_id"))
        .groupBy(*author)
        .agg(F.min("answered_at").alias("answered_at"))
    )
    year = ["project_id", "year"]
    facts = first.join(back, author, "left").join(answers, author, "left").withColumns(
        {"year": F.year("created_at"), "hours": hours_between("created_at", "answered_at")}
    )
    counts = facts.groupBy(*year).agg(
        F.count(F.lit(1)).alias("newcomers"),
        F.count_if("merged").alias("merged"),
        F.count("answered_at").alias("answered"),
        F.count("came_back").alias("returned"),
    )
    median = exact_quantiles(facts, "hours", [0.5], group_cols=year).select(*year, F.col("value").alias("median_answer_hours"))
    return counts.join(median, year, "left").select(*year, "newcomers", "merged", "answered", "median_answer_hours", "returned")
