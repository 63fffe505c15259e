WITH {operators/measure_cells},
ledger AS (SELECT * FROM filled WHERE layout = 'sales' AND sheet_no = 1 AND row_no >= 3)
SELECT m.file_seq, m.sheet_no, m.row_no, m.source_id, m.mes,
  arg_max(y.anio, y.row_no) FILTER (y.anio IS NOT NULL) AS anio,
  max(y.row_no) FILTER (y.anio IS NOT NULL) AS year_row_no,
  CASE WHEN arg_max(y.anio IS NULL, y.row_no) THEN arg_max(y.cell_value, y.row_no) END AS ignored_label
FROM ledger m LEFT JOIN (SELECT * FROM ledger WHERE col_no = 1) y
  ON y.source_id = m.source_id AND y.file_seq = m.file_seq AND y.row_no <= m.row_no
WHERE m.col_no = 2 AND m.mes IS NOT NULL
GROUP BY m.file_seq, m.sheet_no, m.row_no, m.source_id, m.mes
