{operators/members},
{operators/member_ids},
{operators/facts},
replaced_facts AS (
  SELECT * EXCLUDE (table_name) FROM facts WHERE source_id NOT IN (FROM accepted)
  UNION ALL
  SELECT subject,
    (SELECT coalesce(max(fact_id), 0) FROM facts f WHERE f.subject = keyed.subject)
      + row_number() OVER (PARTITION BY subject ORDER BY source_id, first_seq),
    source_id, id_date, id_sistema, id_item, id_region, nivel_geografico, medida
  FROM keyed
)
