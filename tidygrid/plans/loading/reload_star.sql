WITH {plans/loading/loaded_sheets},
{plans/loading/replaced_facts}
SELECT * FROM replaced_facts
