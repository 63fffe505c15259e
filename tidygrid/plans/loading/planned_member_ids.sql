WITH {operators/validation},
loaded AS (SELECT * FROM valid_rows),
{operators/members},
{operators/member_ids}
SELECT dimension, member, id AS member_id, stored_id IS NULL AS is_new FROM members
