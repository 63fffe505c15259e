WITH {operators/readings},
{operators/dedupe},
sources AS (
  SELECT source_id, CAST(4 - count(DISTINCT layout)
    FILTER (layout IN ('generation', 'sales', 'capacity_system', 'capacity_region')) AS INT) AS missing_layouts
  FROM sheet_cells GROUP BY source_id
)
SELECT s.source_id,
  CASE WHEN missing_layouts > 0 THEN 'missing_input' WHEN count(r.reason) > 0 THEN 'rejected' ELSE 'ok' END
    AS status,
  missing_layouts, count(r.row_seq) AS readings, count(r.reason) AS rejected,
  count(*) FILTER (c.subject = 'generation') AS generation_rows,
  count(*) FILTER (c.subject = 'sales') AS sales_rows,
  count(*) FILTER (c.subject = 'capacity') AS capacity_rows,
  count(*) FILTER (c.nivel_geografico = 'REGION') AS capacity_region_rows,
  count(*) FILTER (c.nivel_geografico = 'SISTEMA') AS capacity_system_rows
FROM sources s
LEFT JOIN readings r ON r.source_id = s.source_id
LEFT JOIN current_rows c ON c.row_seq = r.row_seq
GROUP BY s.source_id, missing_layouts
