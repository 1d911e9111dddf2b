-- Missing (null, NaN, infinite) values per wide-table feature on rows closed at or after creation.
WITH f AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, title_length, body_length, files_added, files_deleted, files_updated
  FROM pr_features
), a AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, changes_per_week, merge_proportion FROM author_features
), w AS (
  SELECT i.*, f.title_length, f.body_length, f.files_added, f.files_deleted, f.files_updated, a.changes_per_week, a.merge_proportion,
         CAST(CAST(i.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS c_ts,
         CAST(CAST(i.closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS x_ts
  FROM pr_info i
  LEFT JOIN f ON f.project_id = i.project_id AND f.number = i.number
  LEFT JOIN a ON a.project_id = i.project_id AND a.number = i.number
), v AS (SELECT * FROM w WHERE c_ts IS NOT NULL AND x_ts IS NOT NULL AND x_ts >= c_ts
), m AS (
  SELECT 'additions' AS feature, count(*) FILTER (WHERE additions IS NULL) AS missing FROM v
  UNION ALL SELECT 'deletions', count(*) FILTER (WHERE deletions IS NULL) FROM v
  UNION ALL SELECT 'commits', count(*) FILTER (WHERE commits IS NULL) FROM v
  UNION ALL SELECT 'changed_files', count(*) FILTER (WHERE changed_files IS NULL) FROM v
  UNION ALL SELECT 'conversation_count', count(*) FILTER (WHERE conversation_count IS NULL) FROM v
  UNION ALL SELECT 'title_length', count(*) FILTER (WHERE title_length IS NULL) FROM v
  UNION ALL SELECT 'body_length', count(*) FILTER (WHERE body_length IS NULL) FROM v
  UNION ALL SELECT 'files_added', count(*) FILTER (WHERE files_added IS NULL) FROM v
  UNION ALL SELECT 'files_deleted', count(*) FILTER (WHERE files_deleted IS NULL) FROM v
  UNION ALL SELECT 'files_updated', count(*) FILTER (WHERE files_updated IS NULL) FROM v
  UNION ALL SELECT 'changes_per_week', count(*) FILTER (WHERE changes_per_week IS NULL OR NOT isfinite(changes_per_week)) FROM v
  UNION ALL SELECT 'merge_proportion', count(*) FILTER (WHERE merge_proportion IS NULL OR NOT isfinite(merge_proportion)) FROM v
)
SELECT feature, missing FROM m WHERE missing > 0
