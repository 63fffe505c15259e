WITH {operators/facts},
stored AS (
  -- A value that stands in quotes is marked by a leading 'q'.
  SELECT table_name, fact_id AS row_id, source_id, medida, CAST(NULL AS VARCHAR) AS name,
    list_filter([
      fact_id || '', source_id || '', id_date || '', id_sistema || '', id_item || '', id_region || '',
      'q' || nivel_geografico, medida || ''
    ], lambda value: value IS NOT NULL) AS marked
  FROM facts
  UNION ALL
  SELECT 'dim_date', id_date, NULL, NULL, nombre_mes,
    [id_date || '', 'q' || fecha, anio || '', trimestre || '', mes || '', 'q' || nombre_mes]
  FROM dim_date
  UNION ALL
  SELECT 'dim_sistema', id_sistema, NULL, NULL, nombre_sistema,
    [id_sistema || '', 'q' || nombre_sistema, 'q' || tipo_sistema, 'q' || pais]
  FROM dim_sistema
  UNION ALL
  SELECT 'dim_tecnologia', id_tecnologia, NULL, NULL, tecnologia,
    [id_tecnologia || '', 'q' || tecnologia, 'q' || categoria_tecnologia, 'q' || tipo_recurso,
     if(es_renovable, '1', '0')]
  FROM dim_tecnologia
  UNION ALL
  SELECT 'dim_tipo_cliente', id_tipo_cliente, NULL, NULL, tipo_cliente,
    [id_tipo_cliente || '', 'q' || tipo_cliente, 'q' || segmento_cliente, 'q' || descripcion]
  FROM dim_tipo_cliente
  UNION ALL
  SELECT 'dim_region', id_region, NULL, NULL, region,
    [id_region || '', 'q' || pais, 'q' || zona_geografica, 'q' || region]
  FROM dim_region
)
SELECT table_name, row_id,
  '(' || array_to_string(list_transform(marked, lambda value: CASE
    WHEN value IS NULL THEN 'NULL'
    WHEN value[1] <> 'q' THEN value
    ELSE chr(39) || replace(replace(replace(replace(
      regexp_replace(value[2:], '[\\"\x27]', '\\\0', 'g'),
      chr(0), '\0'), chr(10), '\n'), chr(13), '\r'), chr(26), '\Z') || chr(39)
  END), ',') || ')' AS row_text,
  source_id, medida, name
FROM stored
