WITH {operators/validation},
{operators/dedupe}
SELECT subject, source_id, fecha, sistema, item, region, row_seq, staged_at, nivel_geografico, medida
FROM current_rows
