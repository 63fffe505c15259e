WITH {operators/readings},
landed AS (SELECT source_id, layout, file_seq, min(landed_at) AS staged_at FROM sheet_cells GROUP BY ALL)
SELECT row_number() OVER (
    ORDER BY source_id, list_position(['generation', 'sales', 'capacity'], subject), readings.row_seq
  ) AS row_seq,
  source_id, staged_at, subject, fecha, sistema, CASE WHEN subject <> 'sales' THEN item END AS tecnologia,
  client AS tipo_cliente, region, nivel_geografico, CASE WHEN medida >= 0 THEN medida END AS medida
FROM readings JOIN landed USING (source_id, layout, file_seq)
