WITH {operators/facts},
{plans/maintenance/repointed_facts}
SELECT * EXCLUDE (old_ids),
  CASE WHEN count(DISTINCT old_ids) OVER grain > 1 AND fact_id < max(fact_id) OVER grain THEN 'superseded'
    WHEN old_ids <> concat_ws(',', id_date, id_sistema, id_item, id_region) THEN 'repointed'
    ELSE 'unchanged' END AS action
FROM repointed
WINDOW grain AS (PARTITION BY subject, source_id, id_date, id_sistema, id_item, id_region)
