WITH {operators/facts},
months AS (SELECT source_id, anio, month_start, sum(medida) AS gwh FROM sales GROUP BY ALL),
pairs AS (
  SELECT m.*, e.anio AS earlier_anio, e.gwh AS earlier_gwh,
    date_diff('month', e.month_start, m.month_start) AS age
  FROM months m JOIN months e USING (source_id)
  WHERE age BETWEEN 0 AND 12
)
SELECT source_id, month_start, gwh, sum(earlier_gwh) FILTER (earlier_anio = anio) AS ytd_gwh,
  sum(earlier_gwh) FILTER (age < 12) AS trailing_gwh,
  CAST(count(*) FILTER (age < 12) AS INT) AS trailing_months,
  max(CAST(gwh - earlier_gwh AS DOUBLE) / nullif(earlier_gwh, 0)) FILTER (age = 12) AS year_growth
FROM pairs GROUP BY source_id, month_start, gwh
