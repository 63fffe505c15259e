stored_members AS (
  SELECT dimension, id, spelling, CASE folded(pais) WHEN 'chile' THEN folded(spelling) END AS member_key
  FROM (
    SELECT 'region' AS dimension, id_region AS id, region AS spelling, pais FROM dim_region
    UNION ALL SELECT 'date', id_date, CAST(fecha AS VARCHAR), 'Chile' FROM dim_date
    UNION ALL SELECT 'system', id_sistema, nombre_sistema, 'Chile' FROM dim_sistema
    UNION ALL SELECT 'technology', id_tecnologia, tecnologia, 'Chile' FROM dim_tecnologia
    UNION ALL SELECT 'client', id_tipo_cliente, tipo_cliente, 'Chile' FROM dim_tipo_cliente
  )
)
