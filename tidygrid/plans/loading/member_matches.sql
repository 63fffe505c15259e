WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids}
SELECT n.dimension, member, stored_id AS member_id, spelling AS stored_spelling,
  CASE WHEN stored_id IS NULL THEN 'new' WHEN spelling = member THEN 'exact' ELSE 'respelled' END AS outcome
FROM named n LEFT JOIN stored_members s ON s.dimension = n.dimension AND s.id = n.stored_id
