WITH {functions/numbers},
figures AS (
  SELECT *, CASE layout WHEN 'generation' THEN 15 WHEN 'capacity_system' THEN 11 ELSE 5 END AS total_col
  FROM typed_cells
  WHERE row_no >= 3 AND abs(amount) <= 99999999999999.999999 AND (
    layout = 'generation' AND sheet_no = 1 AND col_no BETWEEN 2 AND 15
    OR layout = 'capacity_system' AND sheet_no IN (1, 2, 3) AND col_no BETWEEN 2 AND 11
    OR layout = 'sales' AND sheet_no = 1 AND col_no BETWEEN 3 AND 5)
)
SELECT source_id, layout, file_seq, sheet_no, row_no,
  CAST(sum(amount) FILTER (col_no = total_col) AS DECIMAL(20, 6)) AS printed,
  sum(amount) FILTER (col_no < total_col) AS computed,
  CAST(count(*) FILTER (col_no < total_col) AS INT) AS details,
  printed - computed AS difference
FROM figures
GROUP BY source_id, layout, file_seq, sheet_no, row_no
HAVING abs(difference) > 0.01
