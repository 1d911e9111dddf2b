-- Per PR: the repository's open PRs and the author's record just before it opened.
WITH p AS (
  SELECT repo, number, user_login, CAST(created_at AS TIMESTAMPTZ) AS c, CAST(closed_at AS TIMESTAMPTZ) AS d, merged_at
  FROM pr_list
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
), j AS (
  SELECT a.repo, a.number, b.c, b.d, b.merged_at, b.repo IS NOT NULL AS earlier, coalesce(b.d < a.c, false) AS over,
         coalesce(a.user_login = b.user_login, false) AS own, epoch(b.d - b.c) / 3600 AS h
  FROM p a LEFT JOIN p b ON a.repo = b.repo AND b.c < a.c
)
SELECT repo, number, count(*) FILTER (WHERE earlier AND NOT over) AS repo_open_prs,
       count(*) FILTER (WHERE own) AS author_prs,
       count(*) FILTER (WHERE own AND over) AS author_closed,
       avg(CASE WHEN merged_at IS NULL THEN 0.0 ELSE 1.0 END) FILTER (WHERE own AND over) AS author_merge_rate,
       avg(h) FILTER (WHERE own AND over AND h >= 0) AS author_mean_ttc_hours
FROM j GROUP BY repo, number
