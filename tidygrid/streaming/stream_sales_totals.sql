WITH {operators/validation},
{operators/dedupe}
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month_start, item AS tipo_cliente, sum(medida) AS gwh,
  count(*) AS grains, count(*) FILTER (versions > 1) AS revised_grains
FROM current_rows WHERE subject = 'sales'
GROUP BY ALL
