WITH {operators/readings},
{operators/dedupe},
findings (source_id, reason, detail) AS (
  SELECT source_id, 'missing_input', layout FROM (
    SELECT source_id, unnest(['generation', 'sales', 'capacity_system', 'capacity_region']) AS layout
    FROM sheet_cells
    EXCEPT SELECT source_id, layout FROM sheet_cells
  )
  UNION ALL
  SELECT source_id, 'rejected', reason FROM readings WHERE reason IS NOT NULL
  GROUP BY subject, source_id, fecha, sistema, item, region, reason
  UNION ALL
  SELECT source_id, 'conflict', 'region' FROM current_rows WHERE length(region) > 100
  UNION ALL
  SELECT source_id, 'conflict', 'colliding_grains' FROM current_rows WHERE length(region) <= 100
  GROUP BY source_id, fecha, sistema, item, folded(region) HAVING count(*) > 1
)
SELECT source_id, reason, detail, count(*) AS cases FROM findings GROUP BY ALL
