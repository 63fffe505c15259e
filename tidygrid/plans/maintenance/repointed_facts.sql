survivors AS (
  SELECT 'date' AS topic, id_date AS id, min(id_date) OVER (PARTITION BY fecha) AS kept FROM dim_date
  UNION ALL
  SELECT 'system', id_sistema, min(id_sistema) OVER (PARTITION BY folded(nombre_sistema)) FROM dim_sistema
  UNION ALL
  SELECT 'technology', id_tecnologia, min(id_tecnologia) OVER (PARTITION BY folded(tecnologia))
  FROM dim_tecnologia
  UNION ALL
  SELECT 'client', id_tipo_cliente, min(id_tipo_cliente) OVER (PARTITION BY folded(tipo_cliente))
  FROM dim_tipo_cliente
  UNION ALL
  SELECT 'region', id_region, min(id_region) OVER (PARTITION BY folded(pais), folded(region))
  FROM dim_region
),
repointed AS (
  SELECT subject, fact_id, source_id, coalesce(d.kept, f.id_date) AS id_date,
    coalesce(s.kept, f.id_sistema) AS id_sistema, coalesce(i.kept, f.id_item) AS id_item,
    coalesce(r.kept, f.id_region) AS id_region, nivel_geografico, medida,
    concat_ws(',', f.id_date, f.id_sistema, f.id_item, f.id_region) AS old_ids
  FROM facts f
  LEFT JOIN survivors d ON d.topic = 'date' AND d.id = f.id_date
  LEFT JOIN survivors s ON s.topic = 'system' AND s.id = f.id_sistema
  LEFT JOIN survivors i
    ON i.topic = CASE WHEN subject = 'sales' THEN 'client' ELSE 'technology' END AND i.id = f.id_item
  LEFT JOIN survivors r ON r.topic = 'region' AND r.id = f.id_region
)
