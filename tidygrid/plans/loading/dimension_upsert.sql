WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids},
stored (table_name, member_id, name, category, detail, es_renovable) AS (
  SELECT 'dim_tecnologia', * FROM dim_tecnologia
  UNION ALL SELECT 'dim_sistema', *, NULL FROM dim_sistema
  UNION ALL SELECT 'dim_tipo_cliente', *, NULL FROM dim_tipo_cliente
), incoming (table_name, member_id, name, category, detail, es_renovable) AS (
  SELECT 'dim_tecnologia', id, smallest, meaning, detail, coalesce(renewable, false)
  FROM described WHERE dimension = 'technology'
  UNION ALL
  SELECT 'dim_sistema', id, smallest, meaning, 'Chile', NULL FROM described WHERE dimension = 'system'
  UNION ALL
  SELECT 'dim_tipo_cliente', id, smallest, meaning, detail, NULL FROM described WHERE dimension = 'client'
), changed AS (
  SELECT i.* REPLACE (coalesce(s.name, i.name) AS name)
  FROM incoming i LEFT JOIN stored s USING (table_name, member_id)
  EXCEPT FROM stored
)
SELECT *, 'updated' AS action FROM changed SEMI JOIN stored USING (table_name, member_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (table_name, member_id)
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (table_name, member_id)
