WITH {operators/facts},
produced AS (SELECT source_id, anio, sum(medida) AS generated_gwh FROM generation GROUP BY ALL),
sold AS (SELECT source_id, anio, sum(medida) AS sold_gwh, count(DISTINCT mes) AS months FROM sales GROUP BY ALL)
SELECT source_id, anio, generated_gwh, sold_gwh, CAST(coalesce(months, 0) AS INT) AS sales_months,
  generated_gwh - sold_gwh AS surplus_gwh, CAST(sold_gwh AS DOUBLE) / nullif(generated_gwh, 0) AS sold_share
FROM produced FULL JOIN sold USING (source_id, anio)
