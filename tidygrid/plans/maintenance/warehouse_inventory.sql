WITH {operators/facts},
counted AS (SELECT * FROM facts),
{plans/maintenance/inventory}
SELECT * FROM inventory
