-- Each PR's author and the author's contributions in its repository, 0 when unlisted.
WITH pl AS (
  SELECT repo, number, user_login,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u
  FROM pr_list
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, user_login DESC NULLS LAST) = 1
), c AS (
  SELECT repo, login, max(contributions) AS contributions FROM contributors GROUP BY repo, login
)
SELECT p.repo, p.number, p.user_login AS author, coalesce(c.contributions, 0) AS contributions
FROM prs p LEFT JOIN c ON c.repo = p.repo AND c.login = p.user_login
