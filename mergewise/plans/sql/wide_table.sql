-- All columns of the three workbook PR tables, one row per pr_info row; leftmost name wins.
WITH f AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, title_length, body_length, files_added, files_deleted, files_updated
  FROM pr_features
), a AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, changes_per_week, merge_proportion FROM author_features
)
SELECT i.number, i.project_id, i.author_id, i.state, i.created_at, i.updated_at, i.merged_at, i.closed_at, i.merged,
       i.additions, i.deletions, i.commits, i.changed_files, i.conversation_count,
       f.title_length, f.body_length, f.files_added, f.files_deleted, f.files_updated,
       a.changes_per_week, a.merge_proportion
FROM pr_info i
LEFT JOIN f ON f.project_id = i.project_id AND f.number = i.number
LEFT JOIN a ON a.project_id = i.project_id AND a.number = i.number
