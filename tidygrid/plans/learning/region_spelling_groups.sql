WITH RECURSIVE {operators/measure_cells},
names AS (
  SELECT folded(region) AS region_key, count(*) AS readings
  FROM measure_cells WHERE layout = 'capacity_region' AND amount IS NOT NULL GROUP BY ALL
), links AS (
  SELECT a.region_key AS here, b.region_key AS there
  FROM names a JOIN names b ON abs(length(a.region_key) - length(b.region_key)) <= 1
  WHERE least(length(a.region_key), length(b.region_key)) >= 4
    AND levenshtein(a.region_key, b.region_key) = 1
), reached (region_key, other) AS (
  SELECT region_key, region_key FROM names
  UNION SELECT region_key, there FROM reached JOIN links ON here = other
)
SELECT own.region_key, own.readings,
  first(other ORDER BY mate.readings DESC, other) AS proposed_key, count(*) AS group_size
FROM names own JOIN reached USING (region_key) JOIN names mate ON mate.region_key = other
GROUP BY own.region_key, own.readings
