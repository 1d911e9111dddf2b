-- Per PR: changed files and sizes from the deduplicated file lists.
WITH f AS (
  SELECT DISTINCT ON (repo, pr_number, filename) repo, pr_number, filename, additions, deletions, changes, patch
  FROM pr_files
  ORDER BY repo, pr_number, filename, changes DESC, additions DESC, deletions DESC, patch IS NULL DESC
)
SELECT repo, pr_number AS number, count(*) AS files, sum(additions) AS additions, sum(deletions) AS deletions,
       sum(changes) AS changes, count(*) FILTER (WHERE patch IS NULL) AS binary_files,
       count(*) FILTER (WHERE contains(lower(filename), 'test')) AS test_files,
       count(DISTINCT CASE WHEN instr(filename, '/') > 0 THEN split_part(filename, '/', 1) ELSE '' END) AS directories,
       max(changes) AS largest_change
FROM f GROUP BY repo, pr_number
