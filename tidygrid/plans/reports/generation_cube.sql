WITH {operators/facts}
SELECT CAST(grouping(anio, categoria_tecnologia, tipo_recurso) AS INT) AS rolled_up, anio,
  categoria_tecnologia, tipo_recurso, sum(medida) AS gwh,
  count(DISTINCT source_id) FILTER (medida > 0) AS producers
FROM generation
GROUP BY CUBE (anio, categoria_tecnologia, tipo_recurso)
HAVING count(*) > 0
