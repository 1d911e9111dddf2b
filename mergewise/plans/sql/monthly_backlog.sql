-- Per repository and month: PRs opened, closed and merged, and those open at its end with their median age.
WITH p AS (
  SELECT repo, merged_at, CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS c,
         CASE WHEN closed_at IS NOT NULL THEN greatest(CAST(created_at AS TIMESTAMPTZ), CAST(closed_at AS TIMESTAMPTZ)) END AT TIME ZONE 'UTC' AS d
  FROM pr_list
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
), s AS (
  SELECT repo, unnest(generate_series(date_trunc('month', min(c)), date_trunc('month', greatest(max(c), max(d))), INTERVAL 1 MONTH)) AS m
  FROM p GROUP BY repo
), j AS (
  SELECT p.*, s.m, s.m + INTERVAL 1 MONTH AS e FROM s JOIN p USING (repo)
)
SELECT repo, CAST(m AS DATE) AS month, count(*) FILTER (WHERE c >= m AND c < e) AS opened,
       count(*) FILTER (WHERE d >= m AND d < e) AS closed,
       count(*) FILTER (WHERE d >= m AND d < e AND merged_at IS NOT NULL) AS merged,
       count(*) FILTER (WHERE c < e AND (d IS NULL OR d >= e)) AS open_at_end,
       median(epoch(e - c) / 86400) FILTER (WHERE c < e AND (d IS NULL OR d >= e)) AS median_open_days
FROM j GROUP BY repo, m
