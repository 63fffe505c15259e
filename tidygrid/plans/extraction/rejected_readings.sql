WITH {operators/readings}
SELECT file_seq, sheet_no, row_no, col_no, source_id, layout, fecha, header, cell_value, reason
FROM readings WHERE reason IS NOT NULL
