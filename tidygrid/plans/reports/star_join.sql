WITH {operators/facts}
SELECT subject, fact_id, source_id, d.fecha, d.anio, d.trimestre, d.mes, d.nombre_mes, s.nombre_sistema,
  s.tipo_sistema, s.pais AS pais_sistema, item, coalesce(categoria_tecnologia, segmento_cliente) AS item_group,
  coalesce(tipo_recurso, descripcion) AS item_detail, es_renovable, region, zona_geografica, pais_region,
  nivel_geografico, medida
FROM star_rows JOIN dim_date d USING (id_date) JOIN dim_sistema s USING (id_sistema)
