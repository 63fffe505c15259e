WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids},
incoming AS (
  SELECT id AS id_region, coalesce(pais, 'Chile') AS pais,
    coalesce(meaning, 'Sin clasificar') AS zona_geografica, coalesce(region, smallest) AS region
  FROM described LEFT JOIN dim_region ON id_region = id WHERE dimension = 'region'
), changed AS (FROM incoming EXCEPT FROM dim_region)
SELECT *, CASE WHEN id_region IN (SELECT id_region FROM dim_region) THEN 'updated' ELSE 'inserted' END
  AS action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM dim_region ANTI JOIN changed USING (id_region)
