WITH {operators/facts},
shares AS (
  SELECT anio, tecnologia, region, sum(medida) AS regional,
    CAST(sum(medida) AS DOUBLE) / sum(sum(medida)) OVER (PARTITION BY anio, tecnologia) AS part
  FROM capacity WHERE nivel_geografico = 'REGION'
  GROUP BY anio, tecnologia, region HAVING sum(medida) > 0
)
SELECT anio, tecnologia, count(*) AS regions, sum(regional) AS mw,
  first(region ORDER BY regional DESC, region) AS top_region, max(part) AS top_share,
  sum(part * part) AS concentration
FROM shares GROUP BY anio, tecnologia
