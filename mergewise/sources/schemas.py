"""Declared schemas of the stored tables.

Every reader passes one of these to ``spark.read.schema(...)`` so that no job
depends on inference and the Parquet scan can prune columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, B, D, I = StringType(), LongType(), BooleanType(), DoubleType(), IntegerType()

API_RESPONSES = _schema(
    ("response_id", L),
    ("endpoint", S),
    ("repo", S),
    ("pr_number", L),
    ("page", I),
    ("status", I),
    ("fetched_at", TimestampType()),
    ("body", S),
)

PR_LIST_FIELDS = [
    ("repo", S),
    ("number", L),
    ("state", S),
    ("title", S),
    ("user_login", S),
    ("body", S),
    ("created_at", S),
    ("updated_at", S),
    ("closed_at", S),
    ("merged_at", S),
]
PR_LIST = _schema(*PR_LIST_FIELDS)

PR_DETAIL_COUNTS = [
    ("merged", B),
    ("comments", L),
    ("review_comments", L),
    ("commits", L),
    ("additions", L),
    ("deletions", L),
    ("changed_files", L),
]
PR_DETAILS = _schema(*PR_LIST_FIELDS, *PR_DETAIL_COUNTS)

PR_FILES = _schema(
    ("sha", S),
    ("filename", S),
    ("additions", L),
    ("deletions", L),
    ("changes", L),
    ("patch", S),
    ("pr_number", L),
    ("repo", S),
)

PR_REVIEWS = _schema(
    ("id", L),
    ("user_login", S),
    ("body", S),
    ("submitted_at", S),
    ("pr_number", L),
    ("repo", S),
)

CONTRIBUTORS = _schema(("login", S), ("contributions", L), ("repo", S))

PR_INFO = _schema(
    ("row_index", L),
    ("number", L),
    ("project_id", L),
    ("author_id", L),
    ("state", S),
    ("created_at", S),
    ("updated_at", S),
    ("merged_at", S),
    ("closed_at", S),
    ("merged", B),
    ("additions", L),
    ("deletions", L),
    ("commits", L),
    ("changed_files", L),
    ("conversation_count", L),
)

PR_FEATURES = _schema(
    ("row_index", L),
    ("number", L),
    ("project_id", L),
    ("title_length", L),
    ("body_length", L),
    ("files_added", L),
    ("files_deleted", L),
    ("files_updated", L),
)

AUTHOR_FEATURES = _schema(
    ("row_index", L),
    ("number", L),
    ("project_id", L),
    ("author_id", L),
    ("changes_per_week", D),
    ("merge_proportion", D),
)

PR_COMMENT_INFO = _schema(
    ("id", L),
    ("belong_to_PR", L),
    ("project_id", L),
    ("author_id", L),
    ("created_at", S),
    ("updated_at", S),
    ("body", S),
)

TABLES: dict[str, StructType] = {
    "api_responses": API_RESPONSES,
    "pr_list": PR_LIST,
    "pr_details": PR_DETAILS,
    "pr_files": PR_FILES,
    "pr_reviews": PR_REVIEWS,
    "contributors": CONTRIBUTORS,
    "pr_info": PR_INFO,
    "pr_features": PR_FEATURES,
    "author_features": AUTHOR_FEATURES,
    "pr_comment_info": PR_COMMENT_INFO,
}

# The five tables a crawl writes, in the order the ingest produces them.
CRAWL_TABLES = ("pr_list", "pr_details", "pr_files", "pr_reviews", "contributors")
