-- Closed PRs with both times present and 0 <= hours to close <= 1000.
WITH pl AS (
  SELECT repo, number,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
         CAST(CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS closed_at
  FROM pr_list WHERE state = 'closed'
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY updated_at DESC, created_at DESC, closed_at DESC NULLS LAST) = 1
), d AS (
  SELECT repo, number, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS ttc_hours
  FROM prs WHERE created_at IS NOT NULL AND closed_at IS NOT NULL
)
SELECT repo, number, ttc_hours FROM d WHERE ttc_hours >= 0 AND ttc_hours <= 1000
