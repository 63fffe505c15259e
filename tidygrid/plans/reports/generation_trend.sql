WITH {operators/facts},
years AS (
  SELECT source_id, anio, sum(medida) AS gwh FROM generation GROUP BY source_id, anio
  UNION ALL SELECT NULL, anio, sum(medida) FROM generation GROUP BY anio
)
SELECT y.source_id, y.anio, y.gwh, y.gwh - b.gwh AS delta_gwh,
  CAST(y.gwh - b.gwh AS DOUBLE) / nullif(b.gwh, 0) AS growth
FROM years y LEFT JOIN years b ON b.source_id IS NOT DISTINCT FROM y.source_id AND b.anio = y.anio - 1
