WITH {operators/validation},
{operators/dedupe}
SELECT subject, source_id, fecha, sistema, item, region, nivel_geografico, medida, first_seq,
  row_seq AS last_seq, versions
FROM current_rows
