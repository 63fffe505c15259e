WITH {operators/facts}
SELECT anio, tipo_cliente, sum(medida) AS gwh, count(DISTINCT source_id) AS sources,
  CAST(sum(medida) AS DOUBLE) / nullif(sum(sum(medida)) OVER (PARTITION BY anio), 0) AS share
FROM sales GROUP BY anio, tipo_cliente
