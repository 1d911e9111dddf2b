-- Per open PR: its number of files and the other open PRs that change one of them.
WITH p AS (
  SELECT repo, number, state FROM pr_list
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
), o AS (SELECT repo, number FROM p WHERE state = 'open'),
f AS (SELECT DISTINCT o.repo, o.number, x.filename FROM o JOIN pr_files x ON x.repo = o.repo AND x.pr_number = o.number),
c AS (
  SELECT a.repo, a.number, list(DISTINCT b.number ORDER BY b.number) AS conflicts
  FROM f a JOIN f b ON a.repo = b.repo AND a.filename = b.filename AND a.number <> b.number GROUP BY ALL
), n AS (SELECT repo, number, count(*) AS files FROM f GROUP BY ALL)
SELECT o.repo, o.number, coalesce(n.files, 0) AS files, coalesce(c.conflicts, []) AS conflicts
FROM o LEFT JOIN n USING (repo, number) LEFT JOIN c USING (repo, number)
