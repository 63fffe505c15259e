WITH {functions/numbers}
SELECT file_seq, sheet_no, row_no, col_no, label_key,
  CASE WHEN amount IS NULL THEN 'not_numeric' WHEN amount < 0 THEN 'negative'
    WHEN amount > 99999999999999.999999 THEN 'overflow' ELSE 'ok' END AS measure_status,
  CASE WHEN amount >= 0 THEN TRY_CAST(amount AS DECIMAL(20, 6)) END AS medida, anio, mes
FROM typed_cells
