-- One feature row per closed PR with details and a known author.
WITH pl AS (
  SELECT repo, number, title, user_login, body,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
         CAST(CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS closed_at,
         CAST(CAST(merged_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS merged_at
  FROM pr_list WHERE state = 'closed'
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY updated_at DESC, title DESC, user_login DESC NULLS LAST, body DESC NULLS LAST) = 1
), rate AS (
  SELECT repo, user_login, count(merged_at) / count(*) AS merge_proportion
  FROM prs WHERE user_login IS NOT NULL GROUP BY repo, user_login
), det AS (
  SELECT repo, number, additions, deletions, changed_files FROM (
    SELECT *, CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u FROM pr_details)
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, additions DESC, deletions DESC, changed_files DESC) = 1
), con AS (
  SELECT repo, login, max(contributions) AS contributions FROM contributors GROUP BY repo, login
), rev AS (
  SELECT repo, pr_number, max(CAST(CAST(submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_at
  FROM pr_reviews GROUP BY repo, pr_number
)
SELECT p.repo, p.number, length(p.title) AS title_length, coalesce(length(p.body), 0) AS body_length,
       p.created_at, p.updated_at, p.merged_at, p.closed_at, p.merged_at IS NOT NULL AS merged,
       r.merge_proportion,
       (epoch_us(p.updated_at) - epoch_us(p.created_at)) / 3.6e9 AS last_pr_update,
       d.additions, d.deletions, d.changed_files,
       coalesce(c.contributions, 0) AS contributions,
       (epoch_us(v.last_at) - epoch_us(p.created_at)) / 3.6e9 AS last_comment_update
FROM prs p
JOIN rate r ON r.repo = p.repo AND r.user_login = p.user_login
JOIN det d ON d.repo = p.repo AND d.number = p.number
LEFT JOIN con c ON c.repo = p.repo AND c.login = p.user_login
LEFT JOIN rev v ON v.repo = p.repo AND v.pr_number = p.number
