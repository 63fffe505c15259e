WITH {operators/facts},
steps AS (
  SELECT *, lag(month_start) OVER (PARTITION BY source_id, id_sistema, id_item ORDER BY month_start) AS before
  FROM sales
)
SELECT source_id, id_sistema, id_item AS id_tipo_cliente, CAST(before + INTERVAL 1 MONTH AS DATE) AS gap_start,
  CAST(month_start - INTERVAL 1 MONTH AS DATE) AS gap_end,
  CAST(date_diff('month', before, month_start) - 1 AS INT) AS months
FROM steps WHERE date_diff('month', before, month_start) > 1
