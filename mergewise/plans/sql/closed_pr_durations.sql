-- Closed PRs, one per (repo, number) (latest UTC updated_at), UTC times and signed hours.
WITH pl AS (
  SELECT repo, number, state,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
         CAST(CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS closed_at,
         CAST(CAST(merged_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS merged_at
  FROM pr_list WHERE state = 'closed'
), prs AS (
  SELECT * FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY updated_at DESC, created_at DESC, closed_at DESC NULLS LAST, merged_at DESC NULLS LAST) = 1
)
SELECT repo, number, created_at, closed_at, merged_at, updated_at,
       merged_at IS NOT NULL AS merged,
       (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS ttc_hours,
       (epoch_us(updated_at) - epoch_us(created_at)) / 3.6e9 AS last_pr_update
FROM prs
