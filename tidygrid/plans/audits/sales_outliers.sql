WITH {operators/facts},
years AS (
  SELECT source_id, id_sistema, id_item, anio, list_sort(list(medida)) AS sorted,
    (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) * 0.5 AS middle
  FROM sales GROUP BY source_id, id_sistema, id_item, anio
)
SELECT fact_id AS id_venta, source_id, fecha, medida AS gwh, CAST(middle AS DOUBLE) AS median_gwh,
  CAST(medida AS DOUBLE) / middle AS ratio
FROM sales JOIN years USING (source_id, id_sistema, id_item, anio)
WHERE len(sorted) >= 6 AND middle > 0 AND (medida > middle * 4 OR medida * 4 < middle)
