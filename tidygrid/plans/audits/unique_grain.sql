WITH {operators/facts},
keys (table_name, row_id, natural_key) AS (
  SELECT table_name, fact_id, [concat_ws(',', source_id, id_date, id_sistema, id_item, id_region)] FROM facts
  UNION ALL SELECT 'dim_date', id_date, [CAST(fecha AS VARCHAR)] FROM dim_date
  UNION ALL SELECT 'dim_sistema', id_sistema, [folded(nombre_sistema)] FROM dim_sistema
  UNION ALL SELECT 'dim_tecnologia', id_tecnologia, [folded(tecnologia)] FROM dim_tecnologia
  UNION ALL SELECT 'dim_tipo_cliente', id_tipo_cliente, [folded(tipo_cliente)] FROM dim_tipo_cliente
  UNION ALL SELECT 'dim_region', id_region, [folded(pais), folded(region)] FROM dim_region
)
SELECT table_name, row_id, min(row_id) OVER same AS first_id, count(*) OVER same AS group_size
FROM keys
WINDOW same AS (PARTITION BY table_name, natural_key)
QUALIFY group_size > 1
