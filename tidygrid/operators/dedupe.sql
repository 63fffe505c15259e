current_rows AS (
  -- The last of each grain's valid rows.
  SELECT *, min(row_seq) OVER grain AS first_seq, count(*) OVER grain AS versions
  FROM valid_rows
  WINDOW grain AS (PARTITION BY subject, source_id, fecha, sistema, item, region)
  QUALIFY row_seq = max(row_seq) OVER grain
),
colliding_sources AS (
  SELECT source_id FROM current_rows
  GROUP BY subject, source_id, fecha, sistema, item, folded(region) HAVING count(*) > 1
)
