WITH {plans/loading/loaded_rows},
{plans/loading/replaced_facts}
SELECT * FROM replaced_facts
