WITH {operators/facts},
labelled (report, anio, label, detail, medida) AS (
  SELECT 'capacity_region', anio, region, tecnologia, medida FROM capacity WHERE nivel_geografico = 'REGION'
  UNION ALL SELECT 'generation', anio, NULL, NULL, medida FROM generation
  UNION ALL SELECT 'renewable', anio, CASE WHEN es_renovable THEN 'renewable' ELSE 'other' END, NULL, medida
    FROM generation
  UNION ALL SELECT 'technology', anio, tecnologia, NULL, medida FROM generation
  UNION ALL SELECT 'sales_month', anio, strftime(fecha, '%m'), NULL, medida FROM sales
  UNION ALL SELECT 'sales_client', anio, tipo_cliente, NULL, medida FROM sales
)
SELECT report, anio, label, detail, sum(medida) AS amount FROM labelled GROUP BY ALL
