WITH {operators/facts},
stocks AS (
  SELECT source_id, region, tecnologia, anio, sum(medida) AS mw
  FROM capacity WHERE nivel_geografico = 'REGION' GROUP BY ALL
)
SELECT s.anio, region, tecnologia, count(*) AS sources, sum(greatest(s.mw - b.mw, 0)) AS added_mw,
  sum(greatest(b.mw - s.mw, 0)) AS retired_mw, added_mw - retired_mw AS net_mw
FROM stocks s JOIN stocks b USING (source_id, region, tecnologia)
WHERE b.anio = s.anio - 1
GROUP BY s.anio, region, tecnologia
