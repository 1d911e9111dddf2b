-- Per repository and reviewer: reviews, PRs reviewed, bot flag, median hours from PR creation to review.
WITH r AS (
  SELECT DISTINCT ON (repo, pr_number, id) * FROM pr_reviews WHERE user_login IS NOT NULL
), pl AS (
  SELECT repo, number,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u
  FROM pr_list
), prs AS (
  SELECT * FROM pl QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, created_at DESC) = 1
), d AS (
  SELECT r.repo, r.user_login AS reviewer,
         (epoch_us(CAST(CAST(r.submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) - epoch_us(p.created_at)) / 3.6e9 AS hours
  FROM r JOIN prs p ON p.repo = r.repo AND p.number = r.pr_number
), m AS (
  SELECT repo, reviewer, quantile_cont(hours, 0.5) AS median_hours_to_review FROM d GROUP BY repo, reviewer
), c AS (
  SELECT repo, user_login AS reviewer, count(DISTINCT id) AS reviews, count(DISTINCT pr_number) AS prs_reviewed FROM r GROUP BY ALL
)
SELECT c.repo, c.reviewer, c.reviews, c.prs_reviewed, ends_with(c.reviewer, '[bot]') AS is_bot, m.median_hours_to_review
FROM c LEFT JOIN m ON m.repo = c.repo AND m.reviewer = c.reviewer
