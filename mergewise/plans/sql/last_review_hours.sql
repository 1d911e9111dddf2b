-- Per PR of pr_list: distinct reviews and hours from creation to the latest submitted review.
WITH pl AS (
  SELECT repo, number,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u
  FROM pr_list
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, created_at DESC) = 1
), r AS (
  SELECT repo, pr_number, count(DISTINCT id) AS review_count,
         max(CAST(CAST(submitted_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_at
  FROM pr_reviews GROUP BY repo, pr_number
)
SELECT p.repo, p.number, coalesce(r.review_count, 0) AS review_count,
       (epoch_us(r.last_at) - epoch_us(p.created_at)) / 3.6e9 AS last_review_hours
FROM prs p LEFT JOIN r ON r.repo = p.repo AND r.pr_number = p.number
