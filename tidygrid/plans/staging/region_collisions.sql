WITH {operators/validation},
{operators/dedupe}
SELECT source_id, fecha, sistema, item AS tecnologia, folded(region) AS region_key,
  CAST(count(*) AS INT) AS spellings, min(region) AS first_spelling, max(region) AS last_spelling,
  min(medida) AS min_medida, max(medida) AS max_medida
FROM current_rows WHERE subject = 'capacity'
GROUP BY ALL HAVING count(*) > 1
