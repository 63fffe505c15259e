WITH {operators/validation},
sales AS (
  SELECT *, CAST(date_trunc('quarter', staged_at) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
  FROM valid_rows WHERE subject = 'sales'
), known AS (
  SELECT known_on, source_id, fecha, sistema, item, arg_max(medida, row_seq) AS medida
  FROM sales JOIN (SELECT DISTINCT quarter_end AS known_on FROM sales) ON CAST(staged_at AS DATE) <= known_on
  GROUP BY ALL
)
SELECT known_on, CAST(year(fecha) AS INT) AS anio, count(*) AS grains,
  count(DISTINCT source_id) AS sources, sum(medida) AS gwh
FROM known GROUP BY ALL
