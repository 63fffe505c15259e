WITH {operators/validation},
changes AS (
  SELECT *, medida IS DISTINCT FROM lag(medida) OVER (
    PARTITION BY subject, source_id, fecha, sistema, item, region ORDER BY row_seq) AS opens
  FROM valid_rows
), numbered AS (
  SELECT *, CAST(count(*) FILTER (opens) OVER (
    PARTITION BY subject, source_id, fecha, sistema, item, region ORDER BY row_seq) AS INT) AS version_no
  FROM changes
), versions AS (
  SELECT subject, source_id, fecha, sistema, item, region, version_no, medida,
    min(row_seq) AS from_seq, count(*) AS confirmations
  FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (confirmations), lead(from_seq) OVER grain AS to_seq, confirmations,
  CAST(medida - lag(medida) OVER grain AS DECIMAL(20, 6)) AS delta
FROM versions
WINDOW grain AS (PARTITION BY subject, source_id, fecha, sistema, item, region ORDER BY version_no)
