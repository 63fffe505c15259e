WITH {operators/facts}
SELECT anio, zona_geografica, region, tecnologia, sum(medida) AS mw,
  CAST(sum(medida) AS DOUBLE) / nullif(sum(sum(medida)) OVER (PARTITION BY anio, zona_geografica, region), 0)
    AS region_share
FROM capacity WHERE nivel_geografico = 'REGION'
GROUP BY anio, zona_geografica, region, tecnologia
