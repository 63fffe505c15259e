WITH {operators/validation},
{operators/dedupe},
loaded AS (SELECT * FROM current_rows),
{operators/members},
{operators/member_ids}
SELECT row_seq, subject, source_id, stored_date AS id_date, stored_sistema AS id_sistema,
  stored_item AS id_item, stored_region AS id_region, medida,
  stored_date IS NOT NULL AND stored_sistema IS NOT NULL AND stored_item IS NOT NULL
    AND (subject <> 'capacity' OR stored_region IS NOT NULL) AS resolved
FROM keyed
