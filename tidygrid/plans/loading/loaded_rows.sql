{operators/validation},
{operators/dedupe},
accepted AS (
  SELECT source_id FROM checked_rows GROUP BY source_id HAVING bool_and(valid)
  EXCEPT SELECT source_id FROM colliding_sources
),
loaded AS (SELECT * FROM current_rows WHERE source_id IN (FROM accepted))
