named AS (
  -- Every member that the loaded rows name, with the stored id that it refers to, if any.
  SELECT n.*, (SELECT min(id) FROM stored_members s
    WHERE s.dimension = n.dimension AND s.member_key = n.member_key) AS stored_id,
    min(member) OVER same AS smallest, max(member) OVER same AS greatest
  FROM (
    SELECT *, folded(member) AS member_key FROM (
      SELECT 'date' AS dimension, CAST(fecha AS VARCHAR) AS member FROM loaded
      UNION SELECT 'system', sistema FROM loaded
      UNION SELECT CASE subject WHEN 'sales' THEN 'client' ELSE 'technology' END, item FROM loaded
      UNION SELECT 'region', region FROM loaded WHERE subject = 'capacity'
    )
  ) n
  WINDOW same AS (PARTITION BY dimension, member_key)
),
members AS (
  SELECT *, coalesce(stored_id,
    (SELECT coalesce(max(id), 0) FROM stored_members s WHERE s.dimension = named.dimension)
      + dense_rank() OVER (PARTITION BY dimension, stored_id ORDER BY smallest)) AS id
  FROM named
),
described AS (
  SELECT DISTINCT dimension, id, stored_id, smallest, meaning, detail, renewable
  FROM members LEFT JOIN vocabulary ON topic = dimension AND term = greatest
),
keyed AS (
  SELECT l.*, d.id AS id_date, s.id AS id_sistema, i.id AS id_item, r.id AS id_region,
    d.stored_id AS stored_date, s.stored_id AS stored_sistema, i.stored_id AS stored_item,
    r.stored_id AS stored_region
  FROM loaded l
  JOIN members d ON d.dimension = 'date' AND d.member = CAST(l.fecha AS VARCHAR)
  JOIN members s ON s.dimension = 'system' AND s.member = l.sistema
  JOIN members i ON i.dimension IN ('client', 'technology') AND i.member = l.item
  LEFT JOIN (SELECT * FROM members WHERE dimension = 'region') r ON r.member = l.region
)
