WITH stored AS (
  SELECT source_id FROM fact_generacion_electrica
  UNION SELECT source_id FROM fact_ventas_energia
  UNION SELECT source_id FROM fact_capacidad_instalada
), owed AS (
  SELECT source_id, unnest(['generation', 'sales', 'capacity_system', 'capacity_region']) AS layout
  FROM (FROM stored UNION SELECT source_id FROM sheet_cells UNION SELECT source_id FROM workbooks)
  EXCEPT SELECT source_id, layout FROM sheet_cells
  EXCEPT SELECT source_id, layout FROM workbooks WHERE content IS NOT NULL
)
SELECT source_id, layout, source_id IN (FROM stored) AS has_stored_facts FROM owed
