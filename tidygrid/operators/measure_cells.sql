{functions/numbers},
filled AS (SELECT * FROM typed_cells WHERE cell_value IS NOT NULL),
year_cells AS (SELECT * FROM filled WHERE anio IS NOT NULL),
data_rows AS (
  -- Each data row with the span of its measure columns and the row that heads them.
  SELECT source_id, layout, file_seq, sheet_no, row_no, 1 AS panel, 2 AS first_col,
    CASE layout WHEN 'generation' THEN 14 ELSE 10 END AS last_col, 2 AS header_row,
    make_date(anio, 12, 31) AS fecha,
    CASE layout WHEN 'capacity_system' THEN 'Todas las regiones' END AS region
  FROM year_cells
  WHERE col_no = 1 AND row_no >= 3
    AND (layout = 'generation' AND sheet_no = 1 OR layout = 'capacity_system' AND sheet_no IN (1, 2, 3))
  UNION ALL
  SELECT source_id, layout, file_seq, sheet_no, m.row_no, 1, 3, 9, NULL,
    make_date(arg_max(y.anio, y.row_no), m.mes, 1), NULL
  FROM filled m JOIN year_cells y USING (source_id, layout, file_seq, sheet_no)
  WHERE layout = 'sales' AND sheet_no = 1 AND m.col_no = 2 AND m.mes IS NOT NULL
    AND y.col_no = 1 AND y.row_no BETWEEN 3 AND m.row_no
  GROUP BY source_id, layout, file_seq, sheet_no, m.row_no, m.mes
  UNION ALL
  SELECT source_id, layout, file_seq, sheet_no, r.row_no, col_no, col_no + 1, col_no + 9, max(y.row_no),
    make_date(arg_max(y.anio, y.row_no), 12, 31), r.text
  FROM filled r JOIN year_cells y USING (source_id, layout, file_seq, sheet_no, col_no)
  WHERE layout = 'capacity_region' AND sheet_no = 1 AND col_no IN (1, 13)
    AND r.anio IS NULL AND r.label_key <> 'total' AND y.row_no < r.row_no
  GROUP BY source_id, layout, file_seq, sheet_no, r.row_no, col_no, r.text
),
placed AS (
  SELECT c.*, r.panel, r.header_row, r.fecha, r.region
  FROM filled c JOIN data_rows r USING (source_id, layout, file_seq, sheet_no, row_no)
  WHERE c.col_no BETWEEN r.first_col AND r.last_col
  QUALIFY NOT (c.layout = 'sales' AND c.col_no = 5 AND bool_or(c.col_no IN (3, 4) AND c.amount IS NOT NULL)
    OVER (PARTITION BY c.source_id, c.layout, c.file_seq, c.row_no))
),
measure_cells AS (
  SELECT c.source_id, c.layout, c.file_seq, c.sheet_no, c.panel, c.row_no, c.col_no, c.kind,
    c.cell_value, c.amount, c.fecha, c.region, h.cell_value AS header,
    replace(folded(h.cell_value), '*', '') AS starless_header,
    split_part(c.layout, '_', 1) AS subject,
    CASE c.layout WHEN 'capacity_system' THEN 'SISTEMA' WHEN 'capacity_region' THEN 'REGION' END
      AS nivel_geografico,
    CASE WHEN c.sheet_no = 2 OR c.layout = 'sales' AND c.col_no IN (3, 4, 5) THEN 'SIC'
      WHEN c.sheet_no = 3 OR c.layout = 'sales' AND c.col_no IN (6, 7) THEN 'SING'
      ELSE 'Sistema Eléctrico Nacional' END AS sistema,
    CASE WHEN c.layout <> 'sales' THEN NULL WHEN c.col_no = 5 THEN 'Total'
      WHEN c.col_no IN (3, 6, 8) THEN 'Distribuidor' ELSE 'Libre' END AS client
  FROM placed c LEFT JOIN filled h
    ON h.source_id = c.source_id AND h.layout = c.layout AND h.file_seq = c.file_seq
    AND h.sheet_no = c.sheet_no AND h.row_no = c.header_row AND h.col_no = c.col_no
)
