WITH {operators/facts}
SELECT source_id, anio, tecnologia,
  sum(medida) FILTER (nivel_geografico = 'SISTEMA' AND system_key = 'sistema electrico nacional') AS national_mw,
  sum(medida) FILTER (nivel_geografico = 'SISTEMA' AND system_key IN ('sic', 'sing')) AS grids_mw,
  sum(medida) FILTER (nivel_geografico = 'REGION') AS regions_mw,
  grids_mw - national_mw AS grids_gap, regions_mw - national_mw AS regions_gap
FROM capacity
GROUP BY source_id, anio, tecnologia
HAVING grids_gap <> 0 OR regions_gap <> 0
