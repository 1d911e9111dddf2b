-- Title and body lengths in code points per PR (null body counts 0).
WITH pl AS (
  SELECT repo, number, title, body,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u
  FROM pr_list
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, title DESC, body DESC NULLS LAST) = 1
)
SELECT repo, number, length(title) AS title_length, coalesce(length(body), 0) AS body_length FROM prs
