checked_rows AS (
  -- Each distinct staged row with one flag per rule.
  SELECT *, ok_subject AND ok_fecha AND ok_sistema AND ok_item AND ok_medida AND ok_nivel AND ok_region AS valid
  FROM (
    SELECT *,
      subject IN ('generation', 'sales', 'capacity') AS ok_subject,
      coalesce(year(fecha) BETWEEN 1900 AND 2100, false) AS ok_fecha,
      EXISTS (FROM vocabulary WHERE topic = 'system' AND term = sistema) AS ok_sistema,
      EXISTS (FROM vocabulary WHERE term = item
        AND topic = CASE subject WHEN 'sales' THEN 'client' ELSE 'technology' END) AS ok_item,
      coalesce(medida >= 0, false) AS ok_medida,
      subject <> 'capacity' OR coalesce(nivel_geografico IN ('SISTEMA', 'REGION'), false) AS ok_nivel,
      subject <> 'capacity' OR coalesce(length(region) <= 100, false) AS ok_region
    FROM (
      SELECT DISTINCT row_seq, source_id, staged_at, subject, fecha, sistema, medida,
        CASE subject WHEN 'sales' THEN tipo_cliente ELSE tecnologia END AS item,
        CASE subject WHEN 'capacity' THEN region END AS region,
        CASE subject WHEN 'capacity' THEN nivel_geografico END AS nivel_geografico
      FROM staged_rows
    )
  )
),
valid_rows AS (SELECT * FROM checked_rows WHERE valid)
