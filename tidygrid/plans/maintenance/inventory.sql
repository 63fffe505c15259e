inventory AS (
  -- Counts and id ranges of the dimensions, and of the counted facts by source.
  SELECT table_name, source_id, count(*) AS row_count, min(fact_id) AS min_id, max(fact_id) AS max_id,
    sum(medida) AS total
  FROM counted GROUP BY table_name, source_id
  UNION ALL SELECT 'dim_date', NULL, count(*), min(id_date), max(id_date), NULL FROM dim_date
  UNION ALL SELECT 'dim_sistema', NULL, count(*), min(id_sistema), max(id_sistema), NULL FROM dim_sistema
  UNION ALL SELECT 'dim_tecnologia', NULL, count(*), min(id_tecnologia), max(id_tecnologia), NULL
    FROM dim_tecnologia
  UNION ALL SELECT 'dim_tipo_cliente', NULL, count(*), min(id_tipo_cliente), max(id_tipo_cliente), NULL
    FROM dim_tipo_cliente
  UNION ALL SELECT 'dim_region', NULL, count(*), min(id_region), max(id_region), NULL FROM dim_region
)
