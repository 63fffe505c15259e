WITH offences (table_name, row_id, column_name, bad_number, bad_text) AS (
  SELECT 'fact_capacidad_instalada', id_capacidad, 'nivel_geografico', CAST(NULL AS DECIMAL(20, 6)),
    nivel_geografico
  FROM fact_capacidad_instalada WHERE nivel_geografico NOT IN ('SISTEMA', 'REGION')
  UNION ALL
  SELECT 'fact_capacidad_instalada', id_capacidad, 'capacidad_instalada_mw', capacidad_instalada_mw, NULL
  FROM fact_capacidad_instalada WHERE capacidad_instalada_mw < 0
  UNION ALL
  SELECT 'fact_generacion_electrica', id_generacion, 'energia_generada_gwh', energia_generada_gwh, NULL
  FROM fact_generacion_electrica WHERE energia_generada_gwh < 0
  UNION ALL
  SELECT 'fact_ventas_energia', id_venta, 'energia_vendida_gwh', energia_vendida_gwh, NULL
  FROM fact_ventas_energia WHERE energia_vendida_gwh < 0
  UNION ALL SELECT 'dim_date', id_date, 'anio', anio, NULL FROM dim_date WHERE anio < 1900 OR anio > 2100
  UNION ALL SELECT 'dim_date', id_date, 'trimestre', trimestre, NULL FROM dim_date
    WHERE trimestre < 1 OR trimestre > 4
  UNION ALL SELECT 'dim_date', id_date, 'mes', mes, NULL FROM dim_date WHERE mes < 1 OR mes > 12
)
SELECT * FROM offences
