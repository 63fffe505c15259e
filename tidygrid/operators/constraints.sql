{operators/facts},
faulted AS (
  SELECT f.*, CASE WHEN s.fact_id IS NULL THEN 'orphan' WHEN f.medida < 0 THEN 'negative'
    WHEN f.nivel_geografico NOT IN ('SISTEMA', 'REGION') THEN 'bad_level' END AS fault
  FROM facts f LEFT JOIN star_rows s ON s.subject = f.subject AND s.fact_id = f.fact_id
),
judged AS (
  SELECT * EXCLUDE (fault), coalesce(fault, CASE WHEN row_number() OVER (
      PARTITION BY subject, source_id, id_date, id_sistema, id_item, id_region, fault ORDER BY fact_id DESC
    ) = 1 THEN 'kept' ELSE 'superseded' END) AS verdict
  FROM faulted
)
