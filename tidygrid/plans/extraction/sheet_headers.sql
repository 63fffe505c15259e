WITH {operators/measure_cells},
headers AS (
  SELECT * FROM filled
  WHERE row_no = 2 AND (layout = 'generation' AND sheet_no = 1 AND col_no BETWEEN 2 AND 14
    OR layout = 'capacity_system' AND sheet_no IN (1, 2, 3) AND col_no BETWEEN 2 AND 10)
  UNION ALL
  SELECT h.* FROM filled h JOIN year_cells y USING (source_id, layout, file_seq, sheet_no, row_no)
  WHERE layout = 'capacity_region' AND sheet_no = 1 AND y.col_no IN (1, 13)
    AND h.col_no BETWEEN y.col_no + 1 AND y.col_no + 9
)
SELECT file_seq, sheet_no, row_no, col_no, source_id, layout, cell_value AS header,
  trimmed(starless) AS header_key, meaning AS tecnologia
FROM (SELECT *, replace(folded(cell_value), '*', '') AS starless FROM headers)
LEFT JOIN (SELECT * FROM vocabulary WHERE topic = 'alias') ON term = trimmed(starless)
