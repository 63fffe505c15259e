WITH {operators/facts}
SELECT subject, count(DISTINCT source_id) AS sources, count(fact_id) AS fact_rows,
  count(*) FILTER (nivel_geografico = 'REGION') AS region_rows,
  count(*) FILTER (nivel_geografico = 'SISTEMA') AS system_rows
FROM (SELECT unnest(['generation', 'sales', 'capacity']) AS subject) LEFT JOIN facts USING (subject)
GROUP BY subject
