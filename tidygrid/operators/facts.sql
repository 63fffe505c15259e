facts AS (
  SELECT 'generation' AS subject, 'fact_generacion_electrica' AS table_name, id_generacion AS fact_id,
    source_id, id_date, id_sistema, id_tecnologia AS id_item, CAST(NULL AS BIGINT) AS id_region,
    CAST(NULL AS VARCHAR) AS nivel_geografico, energia_generada_gwh AS medida
  FROM fact_generacion_electrica
  UNION ALL
  SELECT 'sales', 'fact_ventas_energia', id_venta, source_id, id_date, id_sistema, id_tipo_cliente,
    NULL, NULL, energia_vendida_gwh
  FROM fact_ventas_energia
  UNION ALL
  SELECT 'capacity', 'fact_capacidad_instalada', id_capacidad, source_id, id_date, id_sistema,
    id_tecnologia, id_region, nivel_geografico, capacidad_instalada_mw
  FROM fact_capacidad_instalada
),
star_rows AS (
  -- The facts whose ids all have a member, with periods that follow from the date.
  SELECT f.*, d.fecha, CAST(year(d.fecha) AS INT) AS anio, CAST(quarter(d.fecha) AS INT) AS trimestre,
    CAST(month(d.fecha) AS INT) AS mes, CAST(date_trunc('month', d.fecha) AS DATE) AS month_start,
    s.nombre_sistema, folded(s.nombre_sistema) AS system_key,
    coalesce(t.tecnologia, c.tipo_cliente) AS item, t.* EXCLUDE (id_tecnologia),
    c.* EXCLUDE (id_tipo_cliente), r.region, r.zona_geografica, r.pais AS pais_region
  FROM facts f
  JOIN dim_date d ON d.id_date = f.id_date
  JOIN dim_sistema s ON s.id_sistema = f.id_sistema
  LEFT JOIN dim_tecnologia t ON t.id_tecnologia = CASE WHEN f.subject <> 'sales' THEN f.id_item END
  LEFT JOIN dim_tipo_cliente c ON c.id_tipo_cliente = CASE WHEN f.subject = 'sales' THEN f.id_item END
  LEFT JOIN dim_region r ON r.id_region = f.id_region
  WHERE coalesce(t.tecnologia, c.tipo_cliente) IS NOT NULL
    AND (f.subject <> 'capacity' OR r.id_region IS NOT NULL)
),
generation AS (SELECT * FROM star_rows WHERE subject = 'generation'),
sales AS (SELECT * FROM star_rows WHERE subject = 'sales'),
capacity AS (SELECT * FROM star_rows WHERE subject = 'capacity')
