-- Degree-2 terms of additions, deletions, title_length per workbook PR, gaps filled with all-row medians.
WITH f AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, title_length FROM pr_features
), w AS (
  SELECT i.project_id, i.number, CAST(i.additions AS DOUBLE) AS a, CAST(i.deletions AS DOUBLE) AS d, CAST(f.title_length AS DOUBLE) AS t
  FROM pr_info i LEFT JOIN f ON f.project_id = i.project_id AND f.number = i.number
), med AS (
  SELECT quantile_cont(a, 0.5) AS ma, quantile_cont(d, 0.5) AS md, quantile_cont(t, 0.5) AS mt FROM w
), x AS (
  SELECT project_id, number, coalesce(a, ma) AS a, coalesce(d, md) AS d, coalesce(t, mt) AS t FROM w, med
)
SELECT project_id, number, term, position, value FROM (
  SELECT project_id, number, 'additions' AS term, 0 AS position, a AS value FROM x
  UNION ALL SELECT project_id, number, 'deletions', 1, d FROM x
  UNION ALL SELECT project_id, number, 'title_length', 2, t FROM x
  UNION ALL SELECT project_id, number, 'additions^2', 3, a * a FROM x
  UNION ALL SELECT project_id, number, 'additions deletions', 4, a * d FROM x
  UNION ALL SELECT project_id, number, 'additions title_length', 5, a * t FROM x
  UNION ALL SELECT project_id, number, 'deletions^2', 6, d * d FROM x
  UNION ALL SELECT project_id, number, 'deletions title_length', 7, d * t FROM x
  UNION ALL SELECT project_id, number, 'title_length^2', 8, t * t FROM x)
