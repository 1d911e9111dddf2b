-- One feature row per closed workbook PR (inner joins), UTC times, hours to last update and last comment.
WITH i AS (
  SELECT project_id, number, merged, additions, deletions,
         CAST(CAST(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS created_at,
         CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
         CAST(CAST(merged_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS merged_at,
         CAST(CAST(closed_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS closed_at
  FROM pr_info WHERE state = 'closed'
), f AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, title_length, body_length, files_added, files_deleted, files_updated
  FROM pr_features
), a AS (
  SELECT DISTINCT ON (project_id, number) project_id, number, changes_per_week, merge_proportion FROM author_features
), c AS (
  SELECT project_id, belong_to_PR, max(CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_at
  FROM pr_comment_info GROUP BY project_id, belong_to_PR
)
SELECT i.project_id, i.number, i.created_at, i.updated_at, i.merged_at, i.closed_at, i.merged, i.additions, i.deletions,
       (epoch_us(i.updated_at) - epoch_us(i.created_at)) / 3.6e9 AS last_pr_update,
       f.title_length, f.body_length, f.files_added, f.files_deleted, f.files_updated,
       CASE WHEN isfinite(a.changes_per_week) THEN a.changes_per_week END AS changes_per_week,
       CASE WHEN isfinite(a.merge_proportion) THEN a.merge_proportion END AS merge_proportion,
       (epoch_us(c.last_at) - epoch_us(i.created_at)) / 3.6e9 AS last_comment_update
FROM i
JOIN f ON f.project_id = i.project_id AND f.number = i.number
JOIN a ON a.project_id = i.project_id AND a.number = i.number
LEFT JOIN c ON c.project_id = i.project_id AND c.belong_to_PR = i.number
