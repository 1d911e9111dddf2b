"""Reference SQL (DuckDB dialect) for flattening stored API responses.

Each constant is one SELECT over the ``api_responses`` view and states what
the matching job returns.
"""

from __future__ import annotations

_ARRAYS = "('pulls', 'files', 'reviews', 'contributors')"

_CHECKED = f"""r AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'http_status'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN endpoint IN {_ARRAYS} AND json_type(body) <> 'ARRAY' THEN 'wrong_shape'
         WHEN endpoint = 'pull' AND json_type(body) <> 'OBJECT' THEN 'wrong_shape'
    END AS reason
  FROM api_responses
)"""


def _latest(endpoint: str, key: str) -> str:
    return f"""SELECT * FROM r WHERE endpoint = '{endpoint}' AND reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _explode(source: str) -> str:
    return f"""SELECT *, unnest(arr) AS item, unnest(range(len(arr))) AS pos FROM (
    SELECT *, json_extract(body, '$[*]') AS arr FROM {source})"""


_PR_FIELDS = """CAST(json_extract_string(item, '$.number') AS BIGINT) AS number,
  json_extract_string(item, '$.state') AS state,
  json_extract_string(item, '$.title') AS title,
  json_extract_string(item, '$.user.login') AS user_login,
  json_extract_string(item, '$.body') AS body,
  json_extract_string(item, '$.created_at') AS created_at,
  json_extract_string(item, '$.updated_at') AS updated_at,
  json_extract_string(item, '$.closed_at') AS closed_at,
  json_extract_string(item, '$.merged_at') AS merged_at"""

_LISTED = f"""WITH {_CHECKED}, pulls AS (
  {_latest("pulls", "repo, page")}
), items AS (
  {_explode("pulls")}
), listed AS (
  SELECT repo, {_PR_FIELDS}, page, pos FROM items
), keys AS (
  SELECT DISTINCT repo, number FROM listed WHERE number IS NOT NULL
)"""

RESPONSE_VALIDATION = f"""WITH {_CHECKED}
SELECT response_id, endpoint, repo, pr_number, page, status, reason FROM r WHERE reason IS NOT NULL"""

PR_LIST_FROM_RESPONSES = f"""{_LISTED}
SELECT repo, number, state, title, user_login, body, created_at, updated_at, closed_at, merged_at FROM listed"""

PR_DETAILS_FROM_RESPONSES = f"""{_LISTED}, pull AS (
  {_latest("pull", "repo, pr_number")}
), obj AS (
  SELECT repo, body AS item FROM pull
)
SELECT repo, {_PR_FIELDS},
  CAST(json_extract_string(item, '$.merged') AS BOOLEAN) AS merged,
  CAST(json_extract_string(item, '$.comments') AS BIGINT) AS comments,
  CAST(json_extract_string(item, '$.review_comments') AS BIGINT) AS review_comments,
  CAST(json_extract_string(item, '$.commits') AS BIGINT) AS commits,
  CAST(json_extract_string(item, '$.additions') AS BIGINT) AS additions,
  CAST(json_extract_string(item, '$.deletions') AS BIGINT) AS deletions,
  CAST(json_extract_string(item, '$.changed_files') AS BIGINT) AS changed_files
FROM obj
WHERE (repo, CAST(json_extract_string(item, '$.number') AS BIGINT)) IN (SELECT (repo, number) FROM keys)"""

PR_FILES_FROM_RESPONSES = f"""{_LISTED}, pages AS (
  {_latest("files", "repo, pr_number, page")}
), file_items AS (
  {_explode("pages WHERE (repo, pr_number) IN (SELECT (repo, number) FROM keys)")}
)
SELECT json_extract_string(item, '$.sha') AS sha,
  json_extract_string(item, '$.filename') AS filename,
  CAST(json_extract_string(item, '$.additions') AS BIGINT) AS additions,
  CAST(json_extract_string(item, '$.deletions') AS BIGINT) AS deletions,
  CAST(json_extract_string(item, '$.changes') AS BIGINT) AS changes,
  json_extract_string(item, '$.patch') AS patch,
  pr_number, repo
FROM file_items"""

PR_REVIEWS_FROM_RESPONSES = f"""{_LISTED}, pages AS (
  {_latest("reviews", "repo, pr_number, page")}
), review_items AS (
  {_explode("pages WHERE (repo, pr_number) IN (SELECT (repo, number) FROM keys)")}
)
SELECT CAST(json_extract_string(item, '$.id') AS BIGINT) AS id,
  json_extract_string(item, '$.user.login') AS user_login,
  json_extract_string(item, '$.body') AS body,
  json_extract_string(item, '$.submitted_at') AS submitted_at,
  pr_number, repo
FROM review_items"""

CONTRIBUTORS_FROM_RESPONSES = f"""WITH {_CHECKED}, pages AS (
  {_latest("contributors", "repo, page")}
), items AS (
  {_explode("pages")}
)
SELECT json_extract_string(item, '$.login') AS login,
  CAST(json_extract_string(item, '$.contributions') AS BIGINT) AS contributions, repo
FROM items"""

_COUNTS_OF = {
    "pr_list": PR_LIST_FROM_RESPONSES,
    "pr_details": PR_DETAILS_FROM_RESPONSES,
    "pr_files": PR_FILES_FROM_RESPONSES,
    "pr_reviews": PR_REVIEWS_FROM_RESPONSES,
    "contributors": CONTRIBUTORS_FROM_RESPONSES,
}

CRAWL_INGEST = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}) AS q_{name}) AS row_count" for name, sql in _COUNTS_OF.items()]
    + [f"SELECT 'quarantine', (SELECT count(*) FROM (WITH {_CHECKED} SELECT * FROM r WHERE reason IN ('http_status', 'bad_json')))"]
)

INCREMENTAL_CRAWL_UPSERT = f"""SELECT repo, number, state, updated_at, closed_at, merged_at, merged, comments, commits,
  additions, deletions, changed_files FROM ({PR_DETAILS_FROM_RESPONSES}) AS merged_details"""


def _crawl_to_feature_table() -> str:
    from mergewise.plans.sql import load

    body = "\n".join(line for line in load("crawled_features").splitlines() if not line.startswith("--")).strip()
    assert body.startswith("WITH ")
    flat = ",\n".join(f"{name} AS ({sql})" for name, sql in _COUNTS_OF.items() if name != "pr_files")
    return f"WITH {flat},\n{body[len('WITH '):]}"


CRAWL_TO_FEATURE_TABLE = _crawl_to_feature_table()

REFERENCE_SQL = {
    "response_validation": RESPONSE_VALIDATION,
    "pr_list_from_responses": PR_LIST_FROM_RESPONSES,
    "pr_details_from_responses": PR_DETAILS_FROM_RESPONSES,
    "pr_files_from_responses": PR_FILES_FROM_RESPONSES,
    "pr_reviews_from_responses": PR_REVIEWS_FROM_RESPONSES,
    "contributors_from_responses": CONTRIBUTORS_FROM_RESPONSES,
    "crawl_ingest": CRAWL_INGEST,
    "resume_crawl_ingest": CRAWL_INGEST,
    "streaming_response_ingest": PR_REVIEWS_FROM_RESPONSES,
    "incremental_crawl_upsert": INCREMENTAL_CRAWL_UPSERT,
    "crawl_to_feature_table": CRAWL_TO_FEATURE_TABLE,
}
