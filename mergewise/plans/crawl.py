"""Per-PR facts and the feature table built from the crawl tables.

Inputs are the five flat crawl tables (``pr_list``, ``pr_details``,
``pr_reviews``, ``pr_files``, ``contributors``). A PR is identified by
``(repo, number)``; repeated fetches are reduced to the copy with the latest
``updated_at`` (compared in UTC). Every aggregate is grouped on PR or author
keys and partially combined before the shuffle, so a repository holding a
large share of the rows does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.functions import hours_between, text_length, to_utc
from mergewise.operators.dedup import latest_by
from mergewise.operators.joins import look_up
from mergewise.operators.ordered import running_totals
from mergewise.operators.quantiles import exact_quantiles

PR_KEY = ["repo", "number"]

FEATURE_COLUMNS = [
    "repo",
    "number",
    "title_length",
    "body_length",
    "created_at",
    "updated_at",
    "merged_at",
    "closed_at",
    "merged",
    "merge_proportion",
    "last_pr_update",
    "additions",
    "deletions",
    "changed_files",
    "contributions",
    "last_comment_update",
]


TIME_COLUMNS = ("created_at", "updated_at", "closed_at", "merged_at")


def latest_prs(pr_list: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (repo, number): the copy with the latest UTC ``updated_at``,
    with the timestamps converted to UTC ``timestamp_ntz``.

    ``columns`` limits the carried columns before the shuffle, so large text
    such as ``body`` is neither read nor moved when a job does not need it.
    """
    if columns is not None:
        keep = [c for c in pr_list.columns if c in set(columns) | set(PR_KEY) | {"updated_at"}]
        pr_list = pr_list.select(*keep)
    utc = pr_list.withColumns({c: to_utc(c) for c in TIME_COLUMNS if c in pr_list.columns})
    return latest_by(utc, PR_KEY, [F.col("updated_at")])


def closed_prs(pr_list: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Closed PRs (state exactly 'closed'), one per (repo, number)."""
    return latest_prs(pr_list.filter(F.col("state") == "closed"), columns)


def closed_pr_durations(pr_list: DataFrame) -> DataFrame:
    """UTC times, merge flag and signed hours to close and to last update."""
    prs = closed_prs(pr_list, list(TIME_COLUMNS))
    return prs.select(
        "repo",
        "number",
        "created_at",
        "closed_at",
        "merged_at",
        "updated_at",
        F.col("merged_at").isNotNull().alias("merged"),
        hours_between("created_at", "closed_at").alias("ttc_hours"),
        hours_between("created_at", "updated_at").alias("last_pr_update"),
    )


def valid_ttc(df: DataFrame, lo: float = 0.0, hi: float | None = 1000.0, col: str = "ttc_hours") -> DataFrame:
    """Rows whose duration lies in ``[lo, hi]`` (both inclusive; ``hi=None``
    means no upper bound). Outliers are dropped, not clipped; nulls dropped."""
    cond = F.col(col).isNotNull() & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.filter(cond)


def valid_ttc_filter(pr_list: DataFrame, lo: float = 0.0, hi: float | None = 1000.0) -> DataFrame:
    durations = closed_pr_durations(pr_list).filter(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    return valid_ttc(durations, lo, hi).select("repo", "number", "ttc_hours")


def author_merge_rate(pr_list: DataFrame) -> DataFrame:
    """Per (repo, author): distinct closed PRs, merged ones and their share.

    This is the rate the feature table uses; it includes the PR's own outcome
    (it is known only after closing) and PRs that lack details.
    """
    return merge_rate_of(closed_prs(pr_list, ["user_login", "merged_at"]))


def merge_rate_of(closed: DataFrame) -> DataFrame:
    """Author merge rate over already deduplicated closed PRs."""
    prs = closed.filter(F.col("user_login").isNotNull())
    return prs.groupBy("repo", "user_login").agg(
        F.count(F.lit(1)).alias("closed_prs"),
        F.count("merged_at").alias("merged_prs"),
    ).withColumn("merge_proportion", F.col("merged_prs") / F.col("closed_prs"))


def contributor_counts(contributors: DataFrame) -> DataFrame:
    """One contribution count per (repo, login); copies collapse."""
    return contributors.groupBy("repo", "login").agg(F.max("contributions").alias("contributions"))


def contributions_lookup(pr_list: DataFrame, contributors: DataFrame) -> DataFrame:
    """Each PR's author and the author's contributions in that repo (0 if unlisted)."""
    prs = latest_prs(pr_list, ["user_login"]).select("repo", "number", F.col("user_login").alias("author"))
    counts = contributor_counts(contributors).withColumnRenamed("login", "author")
    return look_up(prs, counts, ["repo", "author"], PR_KEY).select(
        "repo",
        "number",
        "author",
        F.coalesce("contributions", F.lit(0)).cast("bigint").alias("contributions"),
    )


def review_activity(pr_reviews: DataFrame) -> DataFrame:
    """Per PR: distinct review ids and the latest submitted time (UTC)."""
    return pr_reviews.groupBy("repo", F.col("pr_number").alias("number")).agg(
        F.countDistinct("id").alias("review_count"),
        F.max(to_utc("submitted_at")).alias("last_review_at"),
    )


def last_review_hours(pr_list: DataFrame, pr_reviews: DataFrame) -> DataFrame:
    prs = latest_prs(pr_list, ["created_at"]).select("repo", "number", "created_at")
    act = review_activity(pr_reviews)
    return prs.join(act, PR_KEY, "left").select(
        "repo",
        "number",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        hours_between("created_at", "last_review_at").alias("last_review_hours"),
    )


def text_lengths(pr_list: DataFrame) -> DataFrame:
    prs = latest_prs(pr_list, ["title", "body"])
    return prs.select(
        "repo",
        "number",
        text_length("title").alias("title_length"),
        text_length("body", null_as_zero=True).alias("body_length"),
    )


def latest_pr_details(pr_details: DataFrame) -> DataFrame:
    """One detail snapshot per PR (latest UTC ``updated_at``) with its fetch count."""
    keep = ["repo", "number", "updated_at", "state", "merged", "commits", "additions", "deletions", "changed_files"]
    utc = pr_details.select(*keep).withColumn("updated_at", to_utc("updated_at"))
    latest = latest_by(utc, PR_KEY, [F.col("updated_at")], count_as="fetch_count")
    return latest.select(
        "repo",
        "number",
        "state",
        "updated_at",
        "merged",
        "commits",
        "additions",
        "deletions",
        "changed_files",
        F.col("fetch_count").cast("bigint").alias("fetch_count"),
    )


def crawled_features(
    pr_list: DataFrame, pr_details: DataFrame, pr_reviews: DataFrame, contributors: DataFrame, text: bool = True
) -> DataFrame:
    """One feature row per closed PR that has details and a known author.

    Texts are measured where they are read; only their lengths move on. Without
    ``text`` they are not read, and both lengths are null.

    Order of work: closed filter and dedup, author merge rate over all closed
    PRs, inner join to the latest details, contributions lookup, and hours
    to the latest review. Times come from ``pr_list``.
    """
    lengths = {"title_length": text_length("title"), "body_length": text_length("body", null_as_zero=True)}
    measured = pr_list.withColumns({k: v if text else F.lit(None).cast("int") for k, v in lengths.items()})
    prs = closed_prs(measured, ["user_login", *lengths, *TIME_COLUMNS])
    rate = merge_rate_of(prs)
    details = latest_pr_details(pr_details).select("repo", "number", "additions", "deletions", "changed_files")
    counts = contributor_counts(contributors).withColumnRenamed("login", "user_login")
    last_review = pr_reviews.groupBy("repo", F.col("pr_number").alias("number")).agg(
        F.max(to_utc("submitted_at")).alias("last_review_at")
    )
    author = ["repo", "user_login"]
    known = rate.select(*author, "merge_proportion").join(counts, author, "left")
    sizes = rate.select(*author, F.col("closed_prs").alias("n"))
    rows = look_up(prs, known, author, PR_KEY, "inner", sizes).join(details, PR_KEY).join(last_review, PR_KEY, "left")
    return rows.select(
        "repo",
        "number",
        "title_length",
        "body_length",
        "created_at",
        "updated_at",
        "merged_at",
        "closed_at",
        F.col("merged_at").isNotNull().alias("merged"),
        F.col("merge_proportion").cast("double").alias("merge_proportion"),
        hours_between("created_at", "updated_at").alias("last_pr_update"),
        "additions",
        "deletions",
        "changed_files",
        F.coalesce("contributions", F.lit(0)).cast("bigint").alias("contributions"),
        hours_between("created_at", "last_review_at").alias("last_comment_update"),
    )


def open_pr_features(pr_list: DataFrame, pr_details: DataFrame, contributors: DataFrame) -> DataFrame:
    """What is known of each open PR, as the feature table has it for closed ones.

    The author's merge rate is null without closed PRs in the repository, and
    the sizes are null without details.
    """
    lengths = {"title_length": text_length("title"), "body_length": text_length("body", null_as_zero=True)}
    opened = latest_prs(pr_list.withColumns(lengths), ["state", "user_login", *lengths]).filter(F.col("state") == "open")
    details = latest_pr_details(pr_details).select(*PR_KEY, "additions", "deletions", "changed_files")
    counts = contributor_counts(contributors).withColumnRenamed("login", "user_login")
    rows = (
        opened.join(author_merge_rate(pr_list), ["repo", "user_login"], "left")
        .join(details, PR_KEY, "left")
        .join(counts, ["repo", "user_login"], "left")
    )
    return rows.select(
        *PR_KEY,
        *lengths,
        "merge_proportion",
        "additions",
        "deletions",
        "changed_files",
        F.coalesce("contributions", F.lit(0)).cast("bigint").alias("contributions"),
    )


def history_at_opening(pr_list: DataFrame) -> DataFrame:
    """What was known of the author and the repository when each PR opened.

    PRs become events: one when they open, and one when they are both open and
    closed. Running totals over a repository's (and an author's) events in time
    order, read just before a PR's own opening, are its history; no PR is
    compared with all others.
    """
    prs = latest_prs(pr_list, ["user_login", "created_at", "closed_at", "merged_at"])
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    hours = hours_between("created_at", "closed_at")
    counts = F.col("closed_at").isNotNull() & (hours >= 0)
    facts = {
        "opened": (zero, one, zero),
        "closed": (zero, zero, one),
        "merged": (zero, zero, F.col("merged_at").isNotNull().cast("long")),
        "timed": (zero, zero, counts.cast("long")),
        "hours": (F.lit(0.0), F.lit(0.0), F.when(counts, hours).otherwise(0.0)),
    }
    times = (F.col("created_at"), F.col("created_at"), F.greatest("created_at", "closed_at"))
    kinds = F.array(*[
        F.struct(F.lit(k).alias("kind"), times[k].alias("at"), *[v[k].alias(name) for name, v in facts.items()]) for k in range(3)
    ])
    # Kind 0 asks for the totals so far; it comes before the events of the same moment.
    events = prs.select("repo", "number", "user_login", F.col("closed_at").isNull().alias("still_open"), F.explode(kinds).alias("e"))
    events = events.select("repo", "number", "user_login", "still_open", "e.*").filter("kind < 2 or not still_open")
    order = [F.col("at"), F.col("kind"), F.col("number")]

    def so_far(rows: DataFrame, group: list[str], names: list[str]) -> DataFrame:
        totals = running_totals(rows, order, {n: F.col(n) for n in names}, group)
        return totals.filter("kind = 0")

    repo = so_far(events, ["repo"], ["opened", "closed"]).select(
        *PR_KEY, (F.col("opened_cum") - F.col("closed_cum")).alias("repo_open_prs")
    )
    author = so_far(events.filter(F.col("user_login").isNotNull()), ["repo", "user_login"], list(facts)).select(
        *PR_KEY,
        F.col("opened_cum").alias("author_prs"),
        F.col("closed_cum").alias("author_closed"),
        F.try_divide("merged_cum", "closed_cum").alias("author_merge_rate"),
        F.try_divide("hours_cum", "timed_cum").alias("author_mean_ttc_hours"),
    )
    return repo.join(author, PR_KEY, "left").select(
        *PR_KEY,
        "repo_open_prs",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("author_prs", "author_closed")],
        "author_merge_rate",
        "author_mean_ttc_hours",
    )


def per_repo_summary(pr_list: DataFrame) -> DataFrame:
    """Per repository: PRs, closed and merged counts, merge rate, median hours
    to close (interpolated, over closed PRs with a non-negative duration) and
    distinct authors."""
    prs = latest_prs(pr_list, ["state", "user_login", "created_at", "closed_at", "merged_at"])
    closed = F.col("state") == "closed"
    counts = prs.groupBy("repo").agg(
        F.count(F.lit(1)).alias("prs"),
        F.count(F.when(closed, 1)).alias("closed_prs"),
        F.count(F.when(closed & F.col("merged_at").isNotNull(), 1)).alias("merged_prs"),
        F.countDistinct("user_login").alias("authors"),
    )
    ttc = prs.filter(closed).select("repo", hours_between("created_at", "closed_at").alias("ttc_hours"))
    ttc = ttc.filter(F.col("ttc_hours") >= 0)
    med = exact_quantiles(ttc, "ttc_hours", [0.5], group_cols=["repo"]).select(
        "repo", F.col("value").alias("median_ttc_hours")
    )
    return counts.join(med, "repo", "left").select(
        "repo",
        F.col("prs").cast("bigint"),
        F.col("closed_prs").cast("bigint"),
        F.col("merged_prs").cast("bigint"),
        F.try_divide(F.col("merged_prs"), F.col("closed_prs")).cast("double").alias("merge_rate"),
        "median_ttc_hours",
        F.col("authors").cast("bigint"),
    )


def pr_file_stats(pr_files: DataFrame) -> DataFrame:
    """Per PR: changed files and their size from the file lists.

    A path counts once, with its largest change, however often the list was
    fetched. ``binary_files`` have no patch text, ``test_files``
    have 'test' in their path, ``directories`` counts distinct top-level
    folders. Aggregates are partial per task, so a PR with thousands of
    files is combined before its shuffle.
    """
    files = pr_files.select(
        "repo", "pr_number", "filename", "additions", "deletions", "changes", F.col("patch").isNull().alias("binary")
    )
    files = latest_by(files, ["repo", "pr_number", "filename"], [F.col("changes")])
    top = F.when(F.instr("filename", "/") > 0, F.substring_index("filename", "/", 1)).otherwise(F.lit(""))
    return files.groupBy("repo", F.col("pr_number").alias("number")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("additions").alias("additions"),
        F.sum("deletions").alias("deletions"),
        F.sum("changes").alias("changes"),
        F.count_if("binary").alias("binary_files"),
        F.count_if(F.lower("filename").contains("test")).alias("test_files"),
        F.countDistinct(top).alias("directories"),
        F.max("changes").alias("largest_change"),
    ).select(
        "repo", "number", *[F.col(c).cast("bigint").alias(c) for c in
                            ("files", "additions", "deletions", "changes", "binary_files", "test_files", "directories", "largest_change")]
    )


def reviewer_activity(pr_list: DataFrame, pr_reviews: DataFrame) -> DataFrame:
    """Per repository and reviewer: reviews given, PRs reviewed, whether the
    account is a bot, and the median hours from a PR's creation to the
    reviewer's submitted reviews of it (interpolated; null without times)."""
    sent = pr_reviews.filter(F.col("user_login").isNotNull()).select("repo", "pr_number", "id", "user_login", to_utc("submitted_at").alias("submitted"))
    reviews = latest_by(sent, ["repo", "pr_number", "id"], [F.col("submitted")])
    counts = reviews.groupBy("repo", F.col("user_login").alias("reviewer")).agg(
        F.countDistinct("id").alias("reviews"),
        F.countDistinct("pr_number").alias("prs_reviewed"),
    )
    created = latest_prs(pr_list, ["created_at"]).select("repo", F.col("number").alias("pr_number"), "created_at")
    delays = reviews.join(created, ["repo", "pr_number"], "inner").select(
        "repo",
        F.col("user_login").alias("reviewer"),
        hours_between("created_at", "submitted").alias("hours"),
    )
    med = exact_quantiles(delays, "hours", [0.5], group_cols=["repo", "reviewer"]).select(
        "repo", "reviewer", F.col("value").alias("median_hours_to_review")
    )
    return counts.join(med, ["repo", "reviewer"], "left").select(
        "repo",
        "reviewer",
        F.col("reviews").cast("bigint"),
        F.col("prs_reviewed").cast("bigint"),
        F.col("reviewer").endswith("[bot]").alias("is_bot"),
        "median_hours_to_review",
    )
