WITH {operators/measure_cells}
SELECT file_seq, source_id, CAST(year(r.fecha) AS INT) AS anio, count(m.amount) AS totals_used,
  count(*) - count(m.amount) AS totals_suppressed
FROM filled c
JOIN data_rows r USING (source_id, layout, file_seq, sheet_no, row_no)
LEFT JOIN measure_cells m USING (source_id, layout, file_seq, sheet_no, row_no, col_no)
WHERE layout = 'sales' AND col_no = 5 AND c.amount IS NOT NULL
GROUP BY 1, 2, 3
