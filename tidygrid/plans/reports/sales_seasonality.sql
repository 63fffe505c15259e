WITH {operators/facts},
months AS (SELECT source_id, anio, mes, sum(medida) AS gwh FROM sales GROUP BY ALL),
complete AS (
  SELECT source_id, anio, CAST(sum(gwh) AS DOUBLE) / 12 AS usual
  FROM months GROUP BY source_id, anio HAVING count(*) FILTER (gwh > 0) = 12
)
SELECT source_id, mes, CAST(count(*) AS INT) AS years, avg(gwh / usual) AS season_index,
  min(gwh / usual) AS min_index, max(gwh / usual) AS max_index
FROM months JOIN complete USING (source_id, anio)
GROUP BY source_id, mes
