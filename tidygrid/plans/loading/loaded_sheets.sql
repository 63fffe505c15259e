{operators/readings},
{operators/dedupe},
accepted AS (
  SELECT source_id FROM sheet_cells
  WHERE layout IN ('generation', 'sales', 'capacity_system', 'capacity_region')
  GROUP BY source_id HAVING count(DISTINCT layout) = 4
  EXCEPT SELECT source_id FROM readings WHERE reason IS NOT NULL OR length(region) > 100
  EXCEPT SELECT source_id FROM colliding_sources
),
loaded AS (SELECT * FROM current_rows WHERE source_id IN (FROM accepted))
