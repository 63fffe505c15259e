WITH {operators/readings},
{operators/dedupe}
SELECT CAST(year(fecha) AS INT) AS anio, count(DISTINCT source_id) AS sources, sum(medida) AS gwh,
  coalesce(sum(medida) FILTER (renewable), 0) AS renewable_gwh,
  CAST(renewable_gwh AS DOUBLE) / nullif(gwh, 0) AS share
FROM current_rows LEFT JOIN vocabulary ON topic = 'technology' AND term = item
WHERE layout = 'generation'
  AND source_id NOT IN (SELECT source_id FROM readings WHERE layout = 'generation' AND reason IS NOT NULL)
GROUP BY 1
