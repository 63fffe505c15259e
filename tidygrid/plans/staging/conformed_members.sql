WITH {operators/validation},
{operators/dedupe},
uses AS (
  SELECT subject, source_id, 'date' AS dimension, CAST(fecha AS VARCHAR) AS member FROM current_rows
  UNION ALL SELECT subject, source_id, 'system', sistema FROM current_rows
  UNION ALL SELECT subject, source_id, 'technology', item FROM current_rows WHERE subject <> 'sales'
  UNION ALL SELECT subject, source_id, 'client', item FROM current_rows WHERE subject = 'sales'
  UNION ALL SELECT subject, source_id, 'region', region FROM current_rows WHERE subject = 'capacity'
)
SELECT dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY member) AS sort_no,
  count(*) FILTER (subject = 'generation') AS generation_rows,
  count(*) FILTER (subject = 'sales') AS sales_rows,
  count(*) FILTER (subject = 'capacity') AS capacity_rows,
  count(DISTINCT source_id) AS sources
FROM uses GROUP BY dimension, member
