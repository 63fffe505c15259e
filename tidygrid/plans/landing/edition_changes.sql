WITH {operators/readings},
editions AS (
  SELECT *, lag(file_seq) OVER (PARTITION BY source_id, layout ORDER BY file_seq) AS previous_file_seq
  FROM (SELECT DISTINCT source_id, layout, file_seq FROM sheet_cells)
  WHERE layout IN ('generation', 'sales', 'capacity_system', 'capacity_region')
  QUALIFY previous_file_seq IS NOT NULL
), contents AS (
  SELECT source_id, layout, file_seq, fecha, sistema, item, coalesce(region, '') AS place,
    arg_max(medida, row_seq) AS medida
  FROM valid_rows GROUP BY ALL
), earlier AS (
  SELECT c.* REPLACE (e.file_seq AS file_seq)
  FROM contents c JOIN editions e
    ON e.source_id = c.source_id AND e.layout = c.layout AND e.previous_file_seq = c.file_seq
), pairs AS (
  SELECT source_id, layout, file_seq, earlier.medida AS was, contents.medida AS now
  FROM contents FULL JOIN earlier USING (source_id, layout, file_seq, fecha, sistema, item, place)
)
SELECT source_id, layout, file_seq, previous_file_seq,
  count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
  count(*) FILTER (was <> now) AS changed, count(*) FILTER (was = now) AS unchanged,
  coalesce(sum(now - was), 0) AS net_change
FROM editions LEFT JOIN pairs USING (source_id, layout, file_seq)
GROUP BY ALL
