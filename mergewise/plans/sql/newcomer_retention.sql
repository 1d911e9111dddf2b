-- Per project and year: how authors' first PRs fared and whether the authors came back.
WITH p AS (SELECT project_id, author_id, number, merged, CAST(created_at AS TIMESTAMPTZ) AS c FROM pr_info),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY project_id, author_id ORDER BY c, number) = 1),
x AS (
  SELECT f.*,
         (SELECT min(CAST(m.created_at AS TIMESTAMPTZ)) FROM pr_comment_info m
          WHERE m.project_id = f.project_id AND m."belong_to_PR" = f.number AND m.author_id <> f.author_id) AS a,
         EXISTS (SELECT 1 FROM p WHERE p.project_id = f.project_id AND p.author_id = f.author_id AND p.number <> f.number
                 AND epoch(p.c - f.c) <= 180 * 86400) AS back
  FROM f
)
SELECT project_id, CAST(year(c AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS newcomers, count(*) FILTER (WHERE merged) AS merged,
       count(a) AS answered, median(epoch(a - c) / 3600) AS median_answer_hours, count(*) FILTER (WHERE back) AS returned
FROM x GROUP BY ALL
