WITH {operators/facts},
generated AS (
  SELECT source_id, anio, tecnologia, sum(medida) AS gwh
  FROM generation WHERE system_key = 'sistema electrico nacional' GROUP BY ALL
), installed AS (
  SELECT source_id, anio, tecnologia, sum(medida) AS mw
  FROM capacity WHERE system_key = 'sistema electrico nacional' AND nivel_geografico = 'SISTEMA' GROUP BY ALL
)
SELECT source_id, anio, tecnologia, gwh, mw,
  CASE WHEN mw > 0 THEN CAST(gwh AS DOUBLE) * 1000 / mw
    / CASE WHEN anio % 4 = 0 AND (anio % 100 <> 0 OR anio % 400 = 0) THEN 8784 ELSE 8760 END
  END AS capacity_factor
FROM generated FULL JOIN installed USING (source_id, anio, tecnologia)
