WITH attributes (table_name, row_id, column_name, stored, expected) AS (
  SELECT 'dim_date', id_date, unnest(['anio', 'trimestre', 'mes', 'nombre_mes']),
    unnest(list_append(CAST([anio, trimestre, mes] AS VARCHAR[]), nombre_mes)),
    unnest(list_append(CAST([year(fecha), quarter(fecha), month(fecha)] AS VARCHAR[]),
      ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
       'Noviembre', 'Diciembre'][month(fecha)]))
  FROM dim_date
  UNION ALL
  SELECT 'dim_sistema', id_sistema, unnest(['tipo_sistema', 'pais']), unnest([tipo_sistema, pais]),
    unnest([meaning, 'Chile'])
  FROM dim_sistema JOIN vocabulary ON topic = 'system' AND folded(term) = folded(nombre_sistema)
  UNION ALL
  SELECT 'dim_tecnologia', id_tecnologia, unnest(['categoria_tecnologia', 'tipo_recurso', 'es_renovable']),
    unnest([categoria_tecnologia, tipo_recurso, CAST(es_renovable AS VARCHAR)]),
    unnest([meaning, detail, CAST(coalesce(renewable, false) AS VARCHAR)])
  FROM dim_tecnologia JOIN vocabulary ON topic = 'technology' AND folded(term) = folded(tecnologia)
  UNION ALL
  SELECT 'dim_tipo_cliente', id_tipo_cliente, unnest(['segmento_cliente', 'descripcion']),
    unnest([segmento_cliente, descripcion]), unnest([meaning, detail])
  FROM dim_tipo_cliente JOIN vocabulary ON topic = 'client' AND folded(term) = folded(tipo_cliente)
  UNION ALL
  SELECT 'dim_region', id_region, 'zona_geografica', zona_geografica, meaning
  FROM dim_region JOIN vocabulary ON topic = 'region' AND folded(term) = folded(region)
  WHERE folded(pais) = 'chile'
)
SELECT * FROM attributes WHERE stored IS DISTINCT FROM expected
