WITH {operators/facts},
years AS (
  SELECT source_id, anio,
    sum(medida) > 0 AND 2 * coalesce(sum(medida) FILTER (es_renovable), 0) > sum(medida) AS green
  FROM generation GROUP BY source_id, anio
), longest AS (
  SELECT source_id, count(*) AS length, min(anio) AS run_start
  FROM (SELECT *, anio - rank() OVER (PARTITION BY source_id ORDER BY anio) AS run FROM years WHERE green)
  GROUP BY source_id, run
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY length DESC, run_start) = 1
)
SELECT source_id, CAST(count(*) AS INT) AS years, CAST(count(*) FILTER (green) AS INT) AS green_years,
  min(anio) FILTER (green) AS first_green_year, CAST(coalesce(length, 0) AS INT) AS longest_run, run_start
FROM years LEFT JOIN longest USING (source_id)
GROUP BY source_id, length, run_start
