WITH monthly_counts AS $silver_as_monthly SELECT * FROM $pareto_states
