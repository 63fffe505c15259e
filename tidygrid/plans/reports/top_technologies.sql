WITH {operators/facts},
sums AS (
  SELECT anio, tecnologia, sum(medida) AS gwh FROM generation GROUP BY anio, tecnologia
  UNION ALL SELECT NULL, tecnologia, sum(medida) FROM generation GROUP BY tecnologia
)
SELECT anio, CAST(row_number() OVER (PARTITION BY anio ORDER BY gwh DESC, tecnologia) AS INT) AS rank_no,
  tecnologia, gwh, CAST(gwh AS DOUBLE) / nullif(sum(gwh) OVER (PARTITION BY anio), 0) AS share
FROM sums QUALIFY rank_no <= 5
