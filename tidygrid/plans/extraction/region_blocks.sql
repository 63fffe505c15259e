WITH {operators/measure_cells}
SELECT y.file_seq, y.sheet_no, y.col_no AS panel, y.row_no AS header_row_no, y.source_id, y.anio,
  count(r.row_no) AS regions, min(r.row_no) AS first_row_no, max(r.row_no) AS last_row_no
FROM year_cells y LEFT JOIN data_rows r
  ON r.source_id = y.source_id AND r.layout = y.layout AND r.file_seq = y.file_seq
  AND r.panel = y.col_no AND r.header_row = y.row_no
WHERE y.layout = 'capacity_region' AND y.sheet_no = 1 AND y.col_no IN (1, 13)
GROUP BY y.file_seq, y.sheet_no, y.col_no, y.row_no, y.source_id, y.anio
