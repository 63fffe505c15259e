WITH {operators/constraints}
SELECT * EXCLUDE (table_name) FROM judged
