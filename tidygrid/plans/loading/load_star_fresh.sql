WITH {plans/loading/loaded_sheets},
stored_members AS (SELECT '' AS dimension, CAST(0 AS BIGINT) AS id, '' AS member_key WHERE false),
{operators/member_ids}
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY source_id, first_seq) AS fact_id,
  source_id, id_date, id_sistema, id_item, id_region, nivel_geografico, medida, fecha, sistema, item,
  r.smallest AS region,
  CASE subject WHEN 'capacity' THEN coalesce(r.meaning, 'Sin clasificar') END AS zona_geografica
FROM keyed LEFT JOIN (SELECT * FROM described WHERE dimension = 'region') r ON r.id = id_region
