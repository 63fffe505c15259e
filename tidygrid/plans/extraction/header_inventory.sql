WITH {operators/readings}
SELECT layout, header_key, item AS tecnologia, count(DISTINCT header) AS spellings,
  count(DISTINCT source_id) AS sources, count(DISTINCT file_seq) AS files, count(*) AS readings
FROM readings WHERE layout <> 'sales'
GROUP BY layout, header_key, item
