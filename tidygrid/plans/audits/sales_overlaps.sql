WITH {operators/facts},
flagged AS (
  SELECT *, count(DISTINCT folded(tipo_cliente) = 'total')
    OVER (PARTITION BY source_id, month_start, id_sistema) = 2 AS doubled
  FROM sales
)
SELECT source_id, month_start,
  bool_or(system_key = 'sistema electrico nacional') AND bool_or(system_key IN ('sic', 'sing'))
    AS systems_overlap,
  bool_or(doubled) AS total_overlap, sum(medida) AS gwh
FROM flagged
GROUP BY source_id, month_start
HAVING systems_overlap OR total_overlap
