WITH {operators/facts}
SELECT source_id, anio, region,
  sum(medida) FILTER (name = 'hidraulica') AS hidraulica,
  sum(medida) FILTER (name = 'carbon') AS carbon,
  sum(medida) FILTER (name = 'diesel') AS diesel,
  sum(medida) FILTER (name = 'gas natural') AS gas_natural,
  sum(medida) FILTER (name = 'eolica') AS eolica,
  sum(medida) FILTER (name = 'solar') AS solar,
  sum(medida) FILTER (name = 'termosolar') AS termosolar,
  sum(medida) FILTER (name = 'geotermica') AS geotermica,
  sum(medida) FILTER (name = 'otros termicos') AS otros_termicos,
  sum(medida) FILTER (name NOT IN ('hidraulica', 'carbon', 'diesel', 'gas natural', 'eolica', 'solar',
    'termosolar', 'geotermica', 'otros termicos')) AS other_mw,
  sum(medida) AS total_mw
FROM (SELECT *, folded(tecnologia) AS name FROM capacity WHERE nivel_geografico = 'REGION')
GROUP BY source_id, anio, region
