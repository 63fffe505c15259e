WITH {operators/measure_cells}
SELECT file_seq, sheet_no, row_no, col_no, source_id, layout, fecha, kind, cell_value,
  kind IN ('number', 'text') AND regexp_full_match(
    replace(trimmed(cell_value), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
  ) AS decimal_comma
FROM measure_cells WHERE amount IS NULL
