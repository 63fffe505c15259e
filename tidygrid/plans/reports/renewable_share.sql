WITH {operators/facts}
SELECT anio, es_renovable, sum(medida) AS gwh,
  CAST(sum(medida) AS DOUBLE) / nullif(sum(sum(medida)) OVER (PARTITION BY anio), 0) AS share
FROM generation GROUP BY anio, es_renovable
