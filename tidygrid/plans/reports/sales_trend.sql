WITH {operators/facts}
SELECT CASE WHEN mes IS NOT NULL THEN 'month' WHEN trimestre IS NOT NULL THEN 'quarter'
    WHEN anio IS NOT NULL THEN 'year' ELSE 'all' END AS period_kind,
  anio, trimestre, mes, sum(medida) AS gwh, count(DISTINCT source_id) AS sources
FROM sales
GROUP BY ROLLUP (anio, trimestre, mes)
HAVING count(*) > 0
