WITH {operators/measure_cells},
spans AS (
  SELECT *, CASE WHEN layout = 'capacity_region' AND col_no >= 13 THEN 13 ELSE 1 END AS panel
  FROM filled
  WHERE layout = 'generation' AND sheet_no = 1 AND row_no >= 3 AND col_no BETWEEN 1 AND 14
    OR layout = 'sales' AND sheet_no = 1 AND row_no >= 3 AND (col_no = 1 OR col_no BETWEEN 3 AND 9)
    OR layout = 'capacity_system' AND sheet_no IN (1, 2, 3) AND row_no >= 3 AND col_no BETWEEN 1 AND 10
    OR layout = 'capacity_region' AND sheet_no = 1 AND (col_no BETWEEN 1 AND 10 OR col_no BETWEEN 13 AND 22)
), lines AS (
  SELECT file_seq, sheet_no, panel, row_no, source_id, layout,
    max(cell_value) FILTER (col_no = panel) AS first_cell, max(label_key) FILTER (col_no = panel) AS label,
    max(anio) FILTER (col_no = panel) AS own_year, count(amount) FILTER (col_no > panel) AS numbers
  FROM spans GROUP BY ALL
), dated AS (
  SELECT *, count(own_year) OVER (PARTITION BY source_id, layout, file_seq, sheet_no, panel ORDER BY row_no)
    AS years_so_far
  FROM lines
)
SELECT file_seq, sheet_no, panel, row_no, source_id, layout,
  CASE WHEN layout IN ('generation', 'capacity_system') OR years_so_far = 0 THEN 'no_year'
    WHEN layout = 'sales' THEN 'no_month' WHEN label = 'total' THEN 'total' ELSE 'no_label' END AS reason,
  first_cell, numbers
FROM dated ANTI JOIN data_rows USING (source_id, layout, file_seq, sheet_no, panel, row_no)
WHERE numbers > 0 AND NOT (layout = 'capacity_region' AND own_year IS NOT NULL)
