WITH owed AS (
  SELECT DISTINCT source_id, unnest(['generation', 'sales', 'capacity_system', 'capacity_region']) AS layout
  FROM workbooks
), landed AS (
  SELECT source_id, layout, count(*) AS files, min(landed_at) AS first_at
  FROM workbooks WHERE content IS NOT NULL GROUP BY ALL
)
SELECT source_id, CAST(coalesce(sum(files), 0) AS BIGINT) AS files, CAST(count(first_at) AS INT) AS layouts,
  coalesce(string_agg(layout, ',' ORDER BY layout) FILTER (first_at IS NULL), '') AS missing,
  CASE count(first_at) WHEN 4 THEN max(first_at) END AS ready_at
FROM owed LEFT JOIN landed USING (source_id, layout)
GROUP BY source_id
