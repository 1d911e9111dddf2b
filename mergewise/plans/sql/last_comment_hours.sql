-- Per workbook PR: distinct comments and hours from creation to the latest comment update.
WITH c AS (
  SELECT project_id, belong_to_PR, count(DISTINCT id) AS comment_count,
         max(CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS last_at
  FROM pr_comment_info GROUP BY project_id, belong_to_PR
)
SELECT i.project_id, i.number, coalesce(c.comment_count, 0) AS comment_count,
       (epoch_us(c.last_at) - epoch_us(CAST(CAST(i.created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP))) / 3.6e9 AS last_comment_update
FROM pr_info i LEFT JOIN c ON c.project_id = i.project_id AND c.belong_to_PR = i.number
