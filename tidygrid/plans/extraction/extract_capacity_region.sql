WITH {operators/readings}
SELECT file_seq, sheet_no, row_no, col_no, source_id, fecha, sistema, item AS tecnologia, region,
  nivel_geografico, medida AS capacidad_mw
FROM valid_rows WHERE layout = 'capacity_region'
