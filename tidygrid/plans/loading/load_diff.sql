WITH {operators/validation},
{operators/facts},
staged AS (
  SELECT source_id, subject, fecha, folded(sistema) AS system_key, folded(item) AS item_key,
    coalesce(folded(region), '') AS region_key, arg_max(medida, row_seq) AS now
  FROM valid_rows GROUP BY ALL
), stored AS (
  SELECT source_id, subject, fecha, system_key, folded(item) AS item_key,
    coalesce(folded(region), '') AS region_key, arg_max(medida, fact_id) AS was
  FROM star_rows WHERE source_id IN (SELECT source_id FROM valid_rows) GROUP BY ALL
)
SELECT source_id, subject, count(*) FILTER (was IS NULL) AS added, count(*) FILTER (now IS NULL) AS removed,
  count(*) FILTER (was <> now) AS changed, count(*) FILTER (was = now) AS unchanged,
  coalesce(sum(was), 0) AS old_total, coalesce(sum(now), 0) AS new_total
FROM staged FULL JOIN stored USING (source_id, subject, fecha, system_key, item_key, region_key)
GROUP BY ALL
