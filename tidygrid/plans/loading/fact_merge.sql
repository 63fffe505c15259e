WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids},
{operators/facts},
merged AS (
  SELECT *, (subject, source_id, id_date, id_sistema, id_item, coalesce(id_region, 0)) AS grain FROM keyed
  QUALIFY row_seq = max(row_seq) OVER (PARTITION BY grain)
), stored AS (
  SELECT *, (subject, source_id, id_date, id_sistema, id_item, coalesce(id_region, 0)) AS grain FROM facts
)
SELECT s.subject, s.fact_id, s.source_id, s.id_date, s.id_sistema, s.id_item, s.id_region,
  coalesce(m.nivel_geografico, s.nivel_geografico) AS nivel_geografico,
  coalesce(m.medida, s.medida) AS medida,
  CASE WHEN m.medida <> s.medida OR m.nivel_geografico <> s.nivel_geografico THEN 'updated'
    ELSE 'unchanged' END AS action
FROM stored s LEFT JOIN merged m USING (grain)
UNION ALL
SELECT subject,
  (SELECT coalesce(max(fact_id), 0) FROM facts f WHERE f.subject = merged.subject)
    + row_number() OVER (PARTITION BY subject ORDER BY row_seq),
  source_id, id_date, id_sistema, id_item, id_region, nivel_geografico, medida, 'inserted'
FROM merged ANTI JOIN stored USING (grain)
