{operators/measure_cells},
readings AS (
  SELECT m.*, trimmed(m.starless_header) AS header_key, coalesce(m.client, v.meaning) AS item,
    TRY_CAST(m.amount AS DECIMAL(20, 6)) AS medida,
    CASE WHEN coalesce(m.client, v.meaning) IS NULL THEN 'unknown_technology'
      WHEN m.amount < 0 THEN 'negative'
      WHEN m.amount > 99999999999999.999999 THEN 'overflow' END AS reason,
    row_number() OVER (ORDER BY m.layout = 'capacity_region', file_seq, sheet_no, panel, row_no, col_no)
      AS row_seq
  FROM measure_cells m
  LEFT JOIN (SELECT * FROM vocabulary WHERE topic = 'alias') v ON v.term = trimmed(m.starless_header)
  WHERE m.amount IS NOT NULL
),
valid_rows AS (SELECT * FROM readings WHERE reason IS NULL)
