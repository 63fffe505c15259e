WITH {operators/readings}
SELECT file_seq, sheet_no, row_no, col_no, source_id, layout, fecha, sistema, item, region, medida,
  arg_max(row_no, row_seq) OVER grain AS winner_row_no,
  arg_max(col_no, row_seq) OVER grain AS winner_col_no,
  arg_max(medida, row_seq) OVER grain AS winner_medida
FROM valid_rows
WINDOW grain AS (PARTITION BY source_id, layout, file_seq, fecha, sistema, item, region)
QUALIFY row_seq < max(row_seq) OVER grain
