WITH {operators/validation},
findings AS (
  SELECT row_seq, source_id, subject,
    unnest(['subject', 'fecha', 'sistema', 'item', 'medida', 'nivel', 'region']) AS rule,
    unnest([ok_subject, ok_fecha, ok_sistema, ok_item, ok_medida, ok_nivel, ok_region]) AS ok,
    unnest([false, fecha IS NULL, coalesce(trimmed(sistema), '') = '', coalesce(trimmed(item), '') = '',
      medida IS NULL, nivel_geografico IS NULL, region IS NULL]) AS missing
  FROM checked_rows
)
SELECT row_seq, rule, source_id, subject, CASE WHEN missing THEN 'missing' ELSE 'invalid' END AS problem
FROM findings WHERE NOT ok
