WITH {operators/facts}
SELECT anio, nombre_sistema, tecnologia, sum(medida) AS mw,
  CAST(sum(medida) AS DOUBLE) / nullif(sum(sum(medida)) OVER (PARTITION BY anio, nombre_sistema), 0)
    AS system_share
FROM capacity WHERE nivel_geografico = 'SISTEMA'
GROUP BY anio, nombre_sistema, tecnologia
