WITH {operators/readings}
SELECT file_seq, sheet_no, row_no, col_no, source_id, fecha, sistema, item AS tecnologia,
  medida AS energia_gwh
FROM valid_rows WHERE layout = 'generation'
