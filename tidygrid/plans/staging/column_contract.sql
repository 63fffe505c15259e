WITH cells AS (
  SELECT source_id, subject,
    unnest(['fecha', 'sistema', 'medida', 'tecnologia', 'tipo_cliente', 'region', 'nivel_geografico'])
      AS column_name,
    unnest([CAST(fecha AS VARCHAR), sistema, CAST(medida AS VARCHAR), tecnologia, tipo_cliente, region,
      nivel_geografico]) AS text
  FROM (SELECT DISTINCT * FROM staged_rows)
)
SELECT source_id, subject, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
  count(*) FILTER (length(text) > CASE column_name WHEN 'nivel_geografico' THEN 20 ELSE 100 END) AS too_long,
  CAST(max(length(text)) FILTER (column_name NOT IN ('fecha', 'medida')) AS INT) AS max_length
FROM cells
WHERE subject = 'generation' AND column_name IN ('fecha', 'sistema', 'medida', 'tecnologia')
  OR subject = 'sales' AND column_name IN ('fecha', 'sistema', 'medida', 'tipo_cliente')
  OR subject = 'capacity' AND column_name <> 'tipo_cliente'
GROUP BY ALL
