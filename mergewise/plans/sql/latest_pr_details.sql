-- Latest detail snapshot per PR (UTC updated_at) with its fetch count.
WITH d AS (
  SELECT *, CAST(CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS u,
         count(*) OVER (PARTITION BY repo, number) AS fetch_count
  FROM pr_details
), l AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY repo, number ORDER BY u DESC, state DESC, merged DESC, commits DESC, additions DESC, deletions DESC, changed_files DESC) = 1
)
SELECT repo, number, state, u AS updated_at, merged, commits, additions, deletions, changed_files, fetch_count FROM l
