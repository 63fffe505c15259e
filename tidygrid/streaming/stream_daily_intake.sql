WITH {operators/validation}
SELECT CAST(staged_at AS DATE) AS staged_on, subject, count(*) AS row_count,
  count(*) FILTER (NOT valid) AS invalid_rows, count(*) FILTER (valid AND medida = 0) AS zero_rows,
  min(fecha) FILTER (valid) AS oldest_fecha, max(fecha) FILTER (valid) AS newest_fecha
FROM checked_rows
GROUP BY ALL
