WITH {operators/facts},
sums AS (SELECT anio, tecnologia, source_id, sum(medida) AS gwh FROM generation GROUP BY ALL HAVING gwh > 0)
SELECT anio, tecnologia, CAST(row_number() OVER ranking AS INT) AS rank_no, source_id, gwh,
  CAST(gwh AS DOUBLE) / sum(gwh) OVER market AS share,
  CAST(sum(gwh) OVER ranking AS DOUBLE) / sum(gwh) OVER market AS cumulative_share
FROM sums
WINDOW market AS (PARTITION BY anio, tecnologia),
  ranking AS (PARTITION BY anio, tecnologia ORDER BY gwh DESC, source_id)
QUALIFY rank_no <= 10
