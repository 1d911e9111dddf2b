-- Per repository: the product-limit estimate of the time to close, with open PRs as censored times.
WITH p AS (
  SELECT repo, closed_at IS NOT NULL AS over,
         epoch(coalesce(CAST(closed_at AS TIMESTAMPTZ), (SELECT max(CAST(updated_at AS TIMESTAMPTZ)) FROM pr_list)) - CAST(created_at AS TIMESTAMPTZ)) / 3600 AS h
  FROM pr_list
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
), t AS (SELECT repo, h, count(*) AS k, count(*) FILTER (WHERE over) AS d FROM p WHERE h >= 0 GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY repo ORDER BY h DESC) AS n FROM t),
s AS (SELECT *, product(1 - d / n) OVER (PARTITION BY repo ORDER BY h) AS stay FROM r)
SELECT repo, CAST(sum(k) AS BIGINT) AS prs, CAST(sum(k) - sum(d) AS BIGINT) AS open_prs,
       min(h) FILTER (WHERE d > 0 AND round(stay, 9) <= 0.5) AS median_hours,
       coalesce(1 - min(stay) FILTER (WHERE h <= 168), 0) AS closed_7_days,
       coalesce(1 - min(stay) FILTER (WHERE h <= 720), 0) AS closed_30_days
FROM s GROUP BY repo
