-- Per repository: PR counts, merge rate, interpolated median hours to close, distinct authors.
WITH pl AS (
  SELECT repo, number, state, user_login, merged_at,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u,
         CAST(CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS closed_at
  FROM pr_list
), prs AS (
  SELECT *, (epoch_us(closed_at) - epoch_us(created_at)) / 3.6e9 AS ttc FROM pl
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, state DESC, user_login DESC NULLS LAST, merged_at DESC NULLS LAST) = 1
)
SELECT repo, count(*) AS prs,
       count(*) FILTER (WHERE state = 'closed') AS closed_prs,
       count(*) FILTER (WHERE state = 'closed' AND merged_at IS NOT NULL) AS merged_prs,
       CASE WHEN count(*) FILTER (WHERE state = 'closed') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE state = 'closed' AND merged_at IS NOT NULL) / count(*) FILTER (WHERE state = 'closed') END AS merge_rate,
       quantile_cont(ttc, 0.5) FILTER (WHERE state = 'closed' AND ttc >= 0) AS median_ttc_hours,
       count(DISTINCT user_login) AS authors
FROM prs GROUP BY repo
