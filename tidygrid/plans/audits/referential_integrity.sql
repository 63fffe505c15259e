WITH {operators/facts},
links AS (
  SELECT table_name, fact_id AS row_id,
    unnest(['id_date', 'id_sistema', CASE subject WHEN 'sales' THEN 'id_tipo_cliente' ELSE 'id_tecnologia' END,
      'id_region']) AS column_name,
    source_id, unnest([id_date, id_sistema, id_item, id_region]) AS missing_id
  FROM facts
), ids (column_name, missing_id) AS (
  SELECT 'id_date', id_date FROM dim_date
  UNION ALL SELECT 'id_sistema', id_sistema FROM dim_sistema
  UNION ALL SELECT 'id_tecnologia', id_tecnologia FROM dim_tecnologia
  UNION ALL SELECT 'id_tipo_cliente', id_tipo_cliente FROM dim_tipo_cliente
  UNION ALL SELECT 'id_region', id_region FROM dim_region
)
SELECT * FROM links ANTI JOIN ids USING (column_name, missing_id) WHERE missing_id IS NOT NULL
